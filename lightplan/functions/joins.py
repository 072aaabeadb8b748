"""Joins of large tables to per-site lookups that stay safe when one site is hot.

A per-site lookup (zone rectangles, gazetteer entries) is small next to the
lamp or event tables but still grows with the number of sites, so it is
never broadcast on faith: adaptive execution broadcasts it when its measured
size allows (``spark.sql.adaptive.autoBroadcastJoinThreshold``). Otherwise
``lookup_join`` shuffles by site. A lookup that is aggregated by site keeps
Spark from splitting a hot site there, so large tables use
``spread_lookup_join``, which deals the rows of a site over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one site are dealt; the lookup is repeated so often.
PARTS = 32


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``big`` to the lookup ``small`` on the equality keys ``on``.

    ``condition`` is an optional residual predicate written against columns
    of both sides; lookup columns other than the keys must have names
    distinct from ``big``'s.
    """
    if how not in ("left", "inner", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    cond = [big[k] == small[k] for k in on]
    if condition is not None:
        cond.append(condition)
    expr = cond[0]
    for c in cond[1:]:
        expr = expr & c
    joined = big.join(small, on=expr, how=how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[small[k] for k in on])


def spread_lookup_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: str, how: str = "left") -> DataFrame:
    """``lookup_join`` with the rows of each key dealt over ``PARTS`` tasks by a hash of ``spread_by``."""
    dealt = big.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int"))
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return lookup_join(dealt, copies, on=[*on, "_part"], how=how).drop("_part")


def gather(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """The rows dealt by ``keys`` over ``tasks`` tasks, by default as many as the session's shuffles have.

    Adaptive execution sizes tasks by their compressed rows. Feed rows are so alike
    that many fit a task's size and then fill its memory, so their number of tasks is fixed.
    """
    return rows.repartition(tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """The distinct rows, gathered by ``keys`` before they are compared, so a join on ``keys`` needs no further shuffle."""
    return gather(rows, *keys, tasks=tasks).distinct()
