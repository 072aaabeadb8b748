"""Feed health: late arrivals per run, weather-feed profile and pages still to fetch.

These tell an operator which runs must be recomputed and which pages are
missing. Each is a pre-aggregation followed by small joins on the run key, so
a site with a large share of the rows costs partial aggregates, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightplan.functions.parsing import trim_space
from lightplan.operators import clean, geo

RUN = ["site_id", "run_date"]


def _count_by_run(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*RUN).agg(F.count(F.lit(1)).alias(name))


def late_rows_by_run(runs: DataFrame, obs: DataFrame, quotes: DataFrame, cards: DataFrame) -> DataFrame:
    """Per run, the rows that bear on it but were fetched after its cut-off ``as_of``.

    History dated d bears on runs d .. d + 2 and prices dated d on runs d - 1
    and d, so each row is fanned out to those run dates and equi-joined to
    the runs; there is no range join.
    """
    hist = clean.clean_weather_history(obs).select("site_id", "ts", "fetched_at")
    hist = hist.withColumn(
        "run_date", F.explode(F.array(*[F.date_add(F.to_date("ts"), k) for k in range(3)]))
    ).join(runs, RUN).filter((F.col("ts") <= F.col("as_of")) & (F.col("fetched_at") > F.col("as_of")))

    prices = quotes.select("site_id", "price_date", "fetched_at").withColumn(
        "run_date", F.explode(F.array(F.col("price_date"), F.date_sub("price_date", 1)))
    ).join(runs, RUN).filter(F.col("fetched_at") > F.col("as_of"))

    events = cards.select("site_id", F.col("listing_date").alias("run_date"), "scraped_at").join(
        runs, RUN
    ).filter(F.col("scraped_at") > F.col("as_of"))

    counts = (
        _count_by_run(hist, "late_history")
        .join(_count_by_run(prices, "late_prices"), RUN, "full")
        .join(_count_by_run(events, "late_events"), RUN, "full")
    )
    cols = ["late_history", "late_prices", "late_events"]
    out = counts.select(*RUN, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.filter(" + ".join(cols) + " > 0")


def weather_feed_quality(obs: DataFrame) -> DataFrame:
    """Per site: rows, repeated rows, cells that do not read as numbers, and rows fetched over a day late.

    Identical rows are first collapsed with their multiplicity, so each
    distinct row is cleaned once and repeats only add to counts.
    """
    distinct = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    parsed = clean.history_values(distinct, keep=["_n"])
    n = F.col("_n")

    def flag(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    return parsed.groupBy("site_id").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        flag(F.col("ts").isNotNull() & F.col("temp_celsius").isNull()).cast("bigint").alias("missing_temp"),
        flag(F.col("ts").isNotNull() & F.col("precip_mm").isNull()).cast("bigint").alias("missing_precip"),
        flag(F.col("ts").isNotNull() & F.col("humidity_percent").isNull()).cast("bigint").alias("missing_humidity"),
        flag(F.col("fetched_at") > F.timestamp_add("DAY", F.lit(1), F.col("ts"))).cast("bigint").alias("late_rows"),
    )


def required_pages(runs: DataFrame) -> DataFrame:
    """Pages each run needs: prices for its two horizon days, weather history for the three days up to it."""
    prices = runs.select(
        *RUN, F.lit("prices").alias("feed"),
        F.explode(F.array(F.col("run_date"), F.date_add("run_date", 1))).alias("page_date"),
    )
    history = runs.select(
        *RUN, F.lit("weather_history").alias("feed"),
        F.explode(F.array(*[F.date_sub("run_date", k) for k in (2, 1, 0)])).alias("page_date"),
    )
    return prices.unionByName(history)


def missing_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Required pages of each run with no stored copy in the archive."""
    stored = pages.select("site_id", "feed", "page_date").distinct()
    return required_pages(runs).join(stored, ["site_id", "feed", "page_date"], "left_anti").select(
        *RUN, "feed", "page_date"
    )


def lamp_feed_issues(nodes: DataFrame, zone_maps: DataFrame) -> DataFrame:
    """Lamps that plans lose or misplace, with the fault of the device export that causes it; a lamp can have several.

    ``type``: the type is not spelled ``light``, so the lamp is left out. ``position``: a
    coordinate is missing or 0. ``zone``: the position lies in no zone. ``box``: the
    electrical box that should feed the lamp is not among the devices of its site.
    """
    devices = nodes.withColumn("kind", F.lower(trim_space(F.col("node_type"))))
    boxes = devices.where("kind = 'box'").select("site_id", F.col("node_id").alias("ebox_id"), F.lit(True).alias("boxed")).distinct()
    lamps = geo.with_zone(devices.where("kind = 'light'"), zone_maps).join(boxes, ["site_id", "ebox_id"], "left")
    placed = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    faults = {
        "type": F.col("node_type") != "light",
        "position": ~placed,
        "zone": placed & (F.col("zone") == geo.UNKNOWN_ZONE),
        "box": F.col("boxed").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in faults.items()]))
    return lamps.select("site_id", "node_id", F.explode(found).alias("issue")).distinct()


def plan_gaps(lamps: DataFrame, runs: DataFrame, fcst: DataFrame, prices: DataFrame, planned: DataFrame, sun: DataFrame) -> DataFrame:
    """Days on which a site with lamps had no complete plan, with the hours each feed gave.

    A day is planned by the run of the day before; ``planned`` holds the run hours that
    have both a forecast and a price. Without civil twilight times (``has_sun``) the
    lamps stay on all day.
    """
    def hours(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("site_id", F.to_date("ts").alias("day")).agg(F.countDistinct("ts").alias(name))

    next_day = F.to_date("ts") == F.date_add("run_date", 1)
    dates = runs.agg(F.date_add(F.min("run_date"), 1).alias("first"), F.date_add(F.max("run_date"), 1).alias("last"))
    # One row with the span of all runs meets every site.
    days = lamps.select("site_id").distinct().crossJoin(F.broadcast(dates)).select("site_id", F.explode(F.sequence("first", "last")).alias("day"))
    sunny = sun.where("civil_start_min IS NOT NULL AND civil_end_min IS NOT NULL").select("site_id", "day", F.lit(True).alias("has_sun")).distinct()
    counts = {"forecast_hours": fcst.where(next_day), "price_hours": prices, "planned_hours": planned.where(next_day)}
    for name, rows in counts.items():
        days = days.join(hours(rows, name), ["site_id", "day"], "left")
    days = days.join(sunny, ["site_id", "day"], "left").fillna(0, list(counts)).fillna({"has_sun": False})
    return days.where("planned_hours < 24 OR NOT has_sun").select("site_id", "day", *counts, "has_sun")


def weather_forecast_check(fcst: DataFrame, obs: DataFrame) -> DataFrame:
    """Forecast against observed temperature and rain, per site and whole hours since 20:00 of the run date.

    A forecast hour is compared with what was observed from its time up to an hour
    later; hours without observations are left out. Each is fanned out to the clock
    hours that it touches, so observations are found by an equi-join.
    """
    forecast = fcst.distinct()
    starts, ends = F.date_trunc("hour", "ts").cast("timestamp_ntz"), F.date_trunc("hour", F.col("ts") + F.expr("INTERVAL 3599 SECONDS")).cast("timestamp_ntz")
    touched = forecast.withColumn("clock", F.explode(F.array_distinct(F.array(starts, ends))))
    seen = obs.distinct().select(
        "site_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("clock"), F.col("ts").alias("seen_ts"),
        F.col("temp_celsius").alias("seen_temp"), (F.col("precip_mm") > 0).alias("seen_rain"),
    )
    met = touched.join(seen, ["site_id", "clock"]).where("seen_ts >= ts AND seen_ts < ts + INTERVAL 1 HOUR")
    hours = met.groupBy(*forecast.columns).agg(F.avg("seen_temp").alias("seen"), F.coalesce(F.max("seen_rain"), F.lit(False)).alias("rained"))
    evening = F.timestamp_add("HOUR", F.lit(20), F.col("run_date").cast("timestamp_ntz"))
    ahead = F.floor(F.timestamp_diff("SECOND", evening, F.col("ts")) / 3600).cast("int")
    both = F.col("temp_celsius").isNotNull() & F.col("seen").isNotNull()
    promised = F.coalesce(F.col("precip_mm") > 0, F.lit(False))
    mean = lambda value, name: F.avg(F.when(both, value)).alias(name)
    return hours.groupBy("site_id", ahead.alias("hours_ahead")).agg(
        F.count(F.lit(1)).alias("hours"),
        mean(F.col("temp_celsius"), "forecast_temp"), mean(F.col("seen"), "observed_temp"),
        mean(F.abs(F.col("temp_celsius") - F.col("seen")), "temp_abs_error"),
        F.count_if(promised & F.col("rained")).alias("rain_hit"),
        F.count_if(~promised & F.col("rained")).alias("rain_missed"),
        F.count_if(promised & ~F.col("rained")).alias("rain_false"),
    )
