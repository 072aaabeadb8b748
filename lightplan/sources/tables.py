"""Declared schemas of the raw feeds and a loader that reads them by name.

Every feed is read with its declared schema, never inferred, so a renamed or
retyped column fails at the scan instead of deep inside a join. Parquet scans
keep predicate pushdown and column pruning: callers select what they need
and Catalyst narrows the ``ReadSchema``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _DB, _I = (
    T.LongType(),
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.DoubleType(),
    T.IntegerType(),
)


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS = {
    "lamp_nodes": _schema(
        ("node_id", _L), ("site_id", _L), ("node_type", _S), ("ebox_id", _L),
        ("lat", _DB), ("lon", _DB), ("updated_at", _TS),
    ),
    "zone_maps": _schema(("site_id", _L), ("zones_json", _S)),
    "weather_obs": _schema(
        ("site_id", _L), ("page_date", _D), ("hour_text", _S), ("temp_text", _S),
        ("dew_point_text", _S), ("humidity_text", _S), ("wind_dir", _S),
        ("wind_speed_text", _S), ("wind_gust_text", _S), ("pressure_text", _S),
        ("precip_text", _S), ("condition", _S), ("fetched_at", _TS),
    ),
    "weather_fcst": _schema(
        ("site_id", _L), ("run_date", _D), ("page_date", _D), ("hour_text", _S),
        ("condition", _S), ("temp_text", _S), ("feels_like_text", _S),
        ("precip_chance_text", _S), ("precip_text", _S), ("cloud_cover_text", _S),
        ("dew_point_text", _S), ("humidity_text", _S), ("wind_speed_text", _S),
        ("pressure_text", _S), ("fetched_at", _TS),
    ),
    "price_quotes": _schema(
        ("site_id", _L), ("price_date", _D), ("hour_range", _S), ("price_text", _S),
        ("fetched_at", _TS),
    ),
    "sun_days": _schema(
        ("site_id", _L), ("day", _D), ("sunrise", _S), ("sunset", _S), ("length", _S),
        ("diff", _S), ("start_astronomical_twilight", _S), ("end_astronomical_twilight", _S),
        ("start_nautical_twilight", _S), ("end_nautical_twilight", _S),
        ("start_civil_twilight", _S), ("end_civil_twilight", _S), ("solar_noon_time", _S),
    ),
    "moon_days": _schema(
        ("site_id", _L), ("day", _D), ("moonrise_left", _S), ("moonset", _S),
        ("moonrise_right", _S), ("meridian_time", _S), ("distance_km", _S),
        ("illumination", _S),
    ),
    "lunations": _schema(
        ("lunation_no", _I), ("year", _I), ("new_moon", _S), ("first_quarter", _S),
        ("full_moon", _S), ("third_quarter", _S),
    ),
    "gazetteer": _schema(
        ("site_id", _L), ("priority", _I), ("place", _S), ("lat", _DB), ("lon", _DB),
    ),
    "city_events": _schema(
        ("card_id", _L), ("site_id", _L), ("listing_date", _D), ("source", _S),
        ("title", _S), ("schedule", _S), ("location", _S), ("lat", _DB), ("lon", _DB),
        ("description", _S), ("scraped_at", _TS),
    ),
    "feed_pages": _schema(
        ("page_id", _L), ("site_id", _L), ("feed", _S), ("page_date", _D), ("url", _S),
        ("html", _S), ("fetched_at", _TS),
    ),
    "portal_pages": _schema(
        ("page_id", _L), ("site_id", _L), ("feed", _S), ("page_date", _D), ("url", _S),
        ("html", _S), ("fetched_at", _TS),
    ),
    "phrase_translations": _schema(
        ("source_text", _S), ("source_lang", _S), ("english_text", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table ``<base_dir>/<name>.parquet`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown feed table {name!r}")
    path, declared = table_path(base_dir, name), SCHEMAS[name]
    stored = spark.read.parquet(path)
    types = {f.name: f.dataType for f in stored.schema}
    if missing := set(declared.names) - set(types):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    if all(types[f.name] == f.dataType for f in declared):
        return stored.select(*declared.names)
    return spark.read.schema(declared).parquet(path)


class Feeds:
    """Lazy accessor for the feed tables under one folder: ``Feeds(spark, d).weather_obs``.

    ``narrow`` may restrict the rows of each table, given its name.
    """

    def __init__(self, spark: SparkSession, base_dir: str, narrow: Callable[[str, DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.narrow = narrow
        self._cache: dict[str, DataFrame] = {}

    def tasks(self, name: str, rows_per_task: int) -> int:
        """As many tasks as the session's shuffles have, or more where one would get over ``rows_per_task`` stored rows of a table."""
        rows = self.spark.read.parquet(table_path(self.base_dir, name)).count()  # from the files' footers
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            rows = read_table(self.spark, self.base_dir, name)
            self._cache[name] = self.narrow(name, rows) if self.narrow else rows
        return self._cache[name]
