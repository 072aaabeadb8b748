"""Shuffling a table of any size into shards, in two passes.

The first pass scatters the records by a seeded hash into buckets that fit in
memory. The second one shuffles every bucket (Spark's ``shuffle`` draws a
Fisher-Yates permutation) and writes it. Buckets follow one another, so the
place of a record among all is known, and shards are equal stretches of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of a bucket. A task holds a bucket a few times over.
BUCKET_BYTES = 32 << 20
# Bytes that a record takes in memory besides its text.
RECORD_BYTES = 100


def record_size(text: Column) -> Column:
    """Bytes of a record on disk: its text and an 8-byte key."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, key: str, text: str, shards: int, folder: str, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records in random order to ``shards`` folders below ``folder``, and return what was written.

    Adds ``shard`` (from 0) and ``slot`` (the place within the shard, from 0) to the
    columns of ``docs``; columns that have these names already are replaced. Shards
    differ by one record at most. Key, text and ``seed`` decide the bucket, so equal
    texts spread over all of them; null keys and texts are records like any others.
    No records give no files and no rows.
    """
    spark = docs.sparkSession
    size = record_size(F.col(text)) + RECORD_BYTES
    buckets = max(1, math.ceil((docs.agg(F.sum(size)).first()[0] or 0) / bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    records = docs.select(F.pmod(mixed, F.lit(buckets)).cast("int").alias("bucket"), mixed.alias("mixed"), F.struct(*columns).alias("record"))
    # One row per bucket: its first place among all records. It joins its bucket as one more row.
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = records.groupBy("bucket").count().select("bucket", F.coalesce(before, F.lit(0)).alias("start"), F.sum("count").over(Window.partitionBy()).alias("total"))
    scattered = records.unionByName(starts, allowMissingColumns=True).repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "mixed")
    shuffled = scattered.groupBy("bucket").agg(F.max("start").alias("start"), F.max("total").alias("total"), F.collect_list("record").alias("records"))
    shuffled = shuffled.select("start", "total", F.shuffle("records", seed).alias("records")).select("start", "total", F.posexplode("records").alias("place", "record"))
    placed = shuffled.withColumn("place", F.col("start") + F.col("place")).withColumn("shard", F.expr(f"place * {shards} div total"))
    slot = F.expr(f"place - (shard * total + {shards - 1}) div {shards}")
    out = placed.select("record.*", slot.alias("slot"), F.col("shard").cast("int").alias("shard"))
    out.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)
