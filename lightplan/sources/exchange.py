"""Readers for feeds exchanged as CSV or JSON files rather than Parquet tables.

CSV feeds are read with their header, every cell as text, and then columns
are selected by name and cast to the declared schema, so a file whose
columns come in another order (or with an extra unnamed index column) still
loads correctly. Zone documents are whole JSON files, one per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightplan.sources.tables import SCHEMAS

# Price pages were saved in Latin-1; every other feed is UTF-8.
FEED_ENCODING = {"price_quotes": "ISO-8859-1"}


def _headed_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """CSV files that share one header; a file whose columns are named or ordered otherwise stops the read."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", encoding)
    return reader.schema(reader.csv(path).schema).option("enforceSchema", False).csv(path)


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A headed CSV feed as the declared schema of ``feed``; columns are matched by name."""
    schema = SCHEMAS[feed]
    raw = _headed_csv(spark, path, FEED_ENCODING.get(feed, "UTF-8"))
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_zone_documents(spark: SparkSession, path: str, site_pattern: str = r"(\d+)[^/]*\.json$") -> DataFrame:
    """Zone JSON documents, one file per site, as ``(site_id, zones_json)`` rows like ``zone_maps``.

    The site id is the first group of ``site_pattern`` matched against the file path.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("zones_json"), F.col("_metadata.file_path").alias("file")
    )
    return docs.select(
        F.regexp_extract("file", site_pattern, 1).try_cast("bigint").alias("site_id"), "zones_json"
    ).filter(F.col("site_id").isNotNull())


def read_zone_files(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Per-zone CSV outputs named ``<prefix><zone>.csv``; the zone (which may hold underscores) comes from the name."""
    df = _headed_csv(spark, path)
    name = F.col("_metadata.file_name")
    return df.withColumn("zone", F.regexp_extract(name, rf"^{prefix}(.*)\.csv$", 1))
