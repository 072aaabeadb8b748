"""Helpers that compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

FEED_TABLES = (
    "lamp_nodes", "zone_maps", "weather_obs", "weather_fcst", "price_quotes", "sun_days", "moon_days",
    "lunations", "gazetteer", "city_events", "feed_pages", "phrase_translations",
)


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed table of ``folder``."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, places: int = 6):
    """A hashable, order-free normal form of a cell: floats rounded, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v), places)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    return v


def spark_rows(df, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall())


def _split(row):
    key = tuple(None if isinstance(x, float) else x for x in row)
    return key, tuple(x for x in row if isinstance(x, float))


def same_rows(a: Counter, b: Counter, rel: float = 1e-9, abs_tol: float = 2e-6) -> bool:
    """Multiset equality, with floats allowed to differ by rounding noise (sum order, last digits)."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    ga, gb = {}, {}
    for rows, g in ((a, ga), (b, gb)):
        for r, n in rows.items():
            k, f = _split(r)
            g.setdefault(k, []).extend([f] * n)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        xs, ys = sorted(ga[k]), sorted(gb[k])
        if len(xs) != len(ys):
            return False
        for x, y in zip(xs, ys):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)):
                return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    """Readable summary of the rows only in ``a`` and only in ``b``."""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"{sum((a - b).values())} only in spark, e.g. {only_a}; "
        f"{sum((b - a).values())} only in sql, e.g. {only_b}"
    )
