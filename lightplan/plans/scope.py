"""Which feed rows a planning run reads, and which runs a feed row bears on.

A run is one site and run date. Most feeds are dated, and a row dated d bears
on the runs from ``first`` to ``last`` days after d. Planning a few runs
reads just their rows; a newly landed row calls for just the runs it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.operators.context import cut_off
from lightplan.sources.tables import Feeds

RUN = ["site_id", "run_date"]

# Per feed: the column that dates its rows, then ``first`` and ``last``.
DATED = {
    "weather_obs": ("page_date", 0, 2),
    "weather_fcst": ("run_date", 0, 0),
    "price_quotes": ("price_date", -1, 0),
    "city_events": ("listing_date", 0, 0),
    "sun_days": ("day", -1, 0),
    "moon_days": ("day", -1, 0),
}
# When the rows of these feeds arrived; the others count as known all along.
ARRIVAL = {"weather_obs": "fetched_at", "weather_fcst": "fetched_at", "price_quotes": "fetched_at", "city_events": "scraped_at"}
# Rows of these feeds bear on all runs of their site.
BY_SITE = ("lamp_nodes", "zone_maps", "gazetteer")


def rows_of_runs(feed: str, rows: DataFrame, runs: DataFrame, price_days: int) -> DataFrame:
    """The rows of a feed that planning ``runs`` (``site_id``, ``run_date``) reads; prices reach back ``price_days`` days.

    The lunar calendar is fixed and small, and earlier phases last into later days, so it stays whole.
    """
    if feed in BY_SITE:
        on, needed = ["site_id"], runs.select("site_id")
    elif feed in DATED:
        day, first, last = DATED[feed]
        if feed == "price_quotes":
            last = max(last, price_days - 1)
        on = ["site_id", day]
        days = F.sequence(F.date_sub("run_date", last), F.date_sub("run_date", first))
        needed = runs.select("site_id", F.explode(days).alias(day))
    else:
        return rows
    return rows.join(needed.distinct(), on, "left_semi").select(rows.columns)


def rows_in_time(feed: str, rows: DataFrame, run_time: str) -> DataFrame:
    """The rows that had arrived by ``run_time`` of their run, for feeds whose rows bear on one run each.

    A row of the other feeds can be late for one run and in time for the next, so
    those are cut off where they meet the runs.
    """
    day, first, last = DATED.get(feed, ("", 0, 1))
    return rows.where(F.col(ARRIVAL[feed]) <= cut_off(run_time, day)) if feed in ARRIVAL and first == last else rows


def runs_with_late_rows(feeds: Feeds, run_time: str) -> DataFrame:
    """(``site_id``, ``run_date``) of every run that a row arriving after its cut-off may bear on."""
    late = []
    for feed, arrived in ARRIVAL.items():
        day, first, last = DATED[feed]
        dates = F.explode(F.array(*[F.date_add(day, k) for k in range(first, last + 1)])).alias("run_date")
        late.append(getattr(feeds, feed).select("site_id", F.col(arrived).alias("arrived"), dates).where(F.col("arrived") > cut_off(run_time)).select(*RUN))
    return reduce(DataFrame.unionByName, late).distinct()


def runs_of_rows(feed: str, rows: DataFrame) -> DataFrame:
    """(``site_id``, ``run_date``) of the runs that feed rows bear on; a null stands for every site or every date."""
    if feed in BY_SITE:
        return rows.select("site_id", F.lit(None).cast("date").alias("run_date"))
    if feed == "lunations":
        # A phase lasts until the next one, so those of a year reach into the years beside it.
        days = F.sequence(F.make_date(F.col("year") - 1, F.lit(12), F.lit(1)), F.make_date(F.col("year") + 1, F.lit(1), F.lit(31)))
        return rows.select(F.lit(None).cast("bigint").alias("site_id"), F.explode(days).alias("run_date"))
    day, first, last = DATED[feed]
    return rows.select("site_id", F.explode(F.array(*[F.date_add(day, k) for k in range(first, last + 1)])).alias("run_date"))


def named_runs(touched: DataFrame, known: DataFrame) -> DataFrame:
    """``touched`` with its nulls spelled out from the ``known`` runs, each run once."""
    touched, known = touched.distinct(), known.select(*RUN).distinct()
    whole_sites = touched.where("run_date IS NULL").select("site_id")
    whole_dates = touched.where("site_id IS NULL").select("run_date")
    return (
        touched.where("run_date IS NOT NULL AND site_id IS NOT NULL").select(*RUN)
        .unionByName(known.join(whole_sites, "site_id", "left_semi").select(*RUN))
        .unionByName(known.join(whole_dates, "run_date", "left_semi").select(*RUN))
        .distinct()
    )
