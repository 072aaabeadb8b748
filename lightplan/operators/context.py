"""Per-run hourly context: forecast joined with prices and sky facts, flags and scores.

A run is one (site_id, run_date); its horizon is run_date and the next day.
Every window here is partitioned by run, so the work spreads over runs and
no window sees more than one run's few dozen hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightplan.config import PHASE_MULTIPLIER, RAIN_BANDS, PlanConfig
from lightplan.functions import parsing as P
from lightplan.functions.joins import distinct_rows
from lightplan.operators import clean

RUN = ["site_id", "run_date"]
# Exact decimal type for sums of prices that feed a threshold.
EXACT = "decimal(18,10)"
# Temperatures are summed along each run as whole numbers of this fraction of a degree, which is exact as well and much faster.
PER_DEGREE = 1_000_000


def cut_off(run_time: str, day: str = "run_date") -> F.Column:
    """The moment a run's data is cut off: its date at the daily run time."""
    hh, mm = (int(x) for x in run_time.split(":"))
    return P.at_minutes(F.col(day), F.lit(hh * 60 + mm))


def plan_runs(fcst: DataFrame, run_time: str = "20:30") -> DataFrame:
    """One run per (site, run_date) with a forecast; ``as_of`` is run_date at the daily run time."""
    return fcst.select(*RUN).distinct().select(*RUN, cut_off(run_time).alias("as_of"))


def hourly_context(fcst: DataFrame, quotes: DataFrame, in_time: str | None = None, tasks: int | None = None) -> DataFrame:
    """Forecast hours of each run inner-joined to the price of the same site and hour.

    ``in_time`` names a run time: prices that arrived after it on the run date are left out.
    """
    f = clean.clean_weather_forecast(fcst)
    f = distinct_rows(f.filter(F.to_date("ts").between(F.col("run_date"), F.date_add("run_date", 1))), "site_id", "ts", tasks=tasks)
    p = distinct_rows(clean.clean_prices(quotes), "site_id", "ts", tasks=tasks)
    joined = f.join(p, ["site_id", "ts"], "inner")
    if in_time:
        joined = joined.filter(F.col("fetched_at") <= cut_off(in_time))
    return joined.select(
        *RUN, "ts", "condition", "temp_celsius", "precip_mm", "precip_percent",
        "cloud_cover_percent", "price_kwh",
    )


def with_price_stats(ctx: DataFrame) -> DataFrame:
    """Adds mean_price, upper_light_price_mean and price_score over each run's joined hours.

    The comparison with the mean and the flat-price test are made exactly in
    decimals (price * count against the sum), so row order cannot flip them.
    """
    w = Window.partitionBy(*RUN)
    p = F.col("price_kwh")
    pd = p.cast(EXACT)
    n = F.count(p).over(w).cast("decimal(10,0)")  # keeps the products below within 38 digits
    s = F.sum(pd).over(w)
    top = F.max(pd).over(w)
    out = ctx.withColumns({"_n": n, "_s": s, "_x": top, "mean_price": F.avg(p).over(w)})
    num = F.col("price_kwh").cast(EXACT) * F.col("_n") - F.col("_s")
    den = F.col("_x") * F.col("_n") - F.col("_s")
    upper = F.coalesce(num > 0, F.lit(False))
    score = F.when(
        (den > 0) & F.col("price_kwh").isNotNull(),
        F.greatest(F.lit(0.0), num.cast("double") / den.cast("double")),
    ).otherwise(F.lit(0.0))
    return out.withColumns({"upper_light_price_mean": upper, "price_score": score}).drop("_n", "_s", "_x")


def horizon_days(runs: DataFrame) -> DataFrame:
    return runs.select(*RUN, F.explode(F.array(F.col("run_date"), F.date_add("run_date", 1))).alias("day"))


def daily_sky(runs: DataFrame, sun: DataFrame, moon: DataFrame, lunations: DataFrame) -> DataFrame:
    """Sun, moon and phase facts for both horizon days of every run; missing facts stay NULL."""
    days = horizon_days(runs)
    s = clean.clean_sun_times(sun).distinct()
    m = clean.clean_moon_times(moon).distinct()
    ph = clean.moon_phase_days(lunations)
    return (
        days.join(s, ["site_id", "day"], "left")
        .join(m, ["site_id", "day"], "left")
        # The phase calendar comes from the fixed lunation table (a few hundred
        # days, independent of the number of sites), so broadcasting it is safe.
        .join(F.broadcast(ph), ["day"], "left")
        .select(
            *RUN, "day", "sunrise_min", "sunset_min", "civil_start_min", "civil_end_min", "sun_hours",
            "moonrise_min", "moonset_min", "moon_hours", "moon_illumination_percent", "moon_distance",
            "moon_phase",
        )
    )


def with_sky_flags(ctx: DataFrame, sky: DataFrame, moon_up: DataFrame | None = None) -> DataFrame:
    """Joins each hour to its day's sky facts and adds the light, night, day and phase flags.

    With ``moon_up`` (from ``clean.moon_up_spans``), ``is_night`` holds while the moon is
    above the horizon instead of between the day's moonset and moonrise.
    """
    j = ctx.withColumn("day", F.to_date("ts")).join(sky, [*RUN, "day"], "left")
    t = P.minute_of_day("ts")
    needs = F.coalesce(~((F.col("civil_start_min") <= t) & (t < F.col("civil_end_min"))), F.lit(True))
    night = F.coalesce((F.col("moonset_min") < t) & (t < F.col("moonrise_min")), F.lit(False))
    if moon_up is not None:
        j = j.join(moon_up, ["site_id", "day"], "left")
        night = F.coalesce(F.exists("spans", lambda s: (s["start"] <= F.col("ts")) & (F.col("ts") < s["end"])), F.lit(False))
    day = F.coalesce((F.col("sunset_min") < t) & (t < F.col("sunrise_min")), F.lit(False))
    mult = F.lit(None).cast("int")
    for name, k in PHASE_MULTIPLIER.items():
        mult = F.when(F.col("moon_phase") == name, F.lit(k)).otherwise(mult)
    return j.withColumns(
        {"needs_artif_light": needs, "is_night": night, "is_day": day, "moon_phase_mult": mult}
    ).drop("spans")


def rain_score(precip_mm) -> F.Column:
    p = F.col(precip_mm) if isinstance(precip_mm, str) else precip_mm
    expr = F.lit(1.0)
    for bound, score in reversed(RAIN_BANDS):
        expr = F.when(p < bound, F.lit(score)).otherwise(expr)
    return F.when(p.isNull(), F.lit(0.0)).otherwise(expr)


def cloud_score(cloud_pct) -> F.Column:
    c = F.col(cloud_pct) if isinstance(cloud_pct, str) else cloud_pct
    return F.coalesce(c * 0.01, F.lit(0.0))


def moon_score(cfg: PlanConfig = PlanConfig()) -> F.Column:
    s = F.col("moon_illumination_percent") * cfg.moon_weight * F.col("moon_phase_mult") / 100
    return F.coalesce(s, F.lit(0.0))


# ---------------------------------------------------------------------------
# Weather timeline and snow cover
# ---------------------------------------------------------------------------

def with_run_pos(ctx: DataFrame) -> DataFrame:
    """Numbers each run's hours 1, 2, ... by time (ties by the remaining columns)."""
    w = Window.partitionBy(*RUN).orderBy(
        "ts", "condition", "temp_celsius", "precip_mm", "precip_percent", "cloud_cover_percent", "price_kwh"
    )
    return ctx.withColumn("hour_pos", F.row_number().over(w))


def run_history(obs: DataFrame, runs: DataFrame, in_time: bool = False, tasks: int | None = None) -> DataFrame:
    """Observed weather of run_date - 2 .. run_date up to the run's cut-off, repeats once.

    With ``in_time``, rows that arrived after the cut-off are left out.

    A history row dated d can only belong to runs d, d + 1 and d + 2, so it is
    fanned out to those three run dates and equi-joined to the runs: no range join.
    The rows of a run are gathered once, and all that follows is done there.
    """
    h = clean.clean_weather_history(obs).withColumn(
        "run_date",
        F.explode(F.array(*[F.date_add(F.to_date("ts"), k) for k in range(3)])),
    )
    fan = distinct_rows(h, *RUN, tasks=tasks)
    known = F.greatest("ts", "fetched_at") if in_time else F.col("ts")
    return fan.join(runs, RUN, "inner").filter(known <= F.col("as_of"))


def weather_timeline(hist: DataFrame, ctx_pos: DataFrame) -> DataFrame:
    """History rows then forecast rows per run, numbered ``pos``; overlaps kept."""
    h = hist.select(
        *RUN, F.lit("history").alias("source"), F.lit(0).alias("_rank"), "ts", "condition", "temp_celsius",
        F.lit(None).cast("int").alias("hour_pos"),
        F.col("humidity_percent").alias("_t1"), F.col("precip_mm").alias("_t2"),
        F.col("pressure_hpa").alias("_t3"), F.col("fetched_at").alias("_t4"),
    )
    f = ctx_pos.select(
        *RUN, F.lit("forecast").alias("source"), F.lit(1).alias("_rank"), "ts", "condition", "temp_celsius",
        "hour_pos",
        F.lit(None).cast("double").alias("_t1"), F.lit(None).cast("double").alias("_t2"),
        F.lit(None).cast("double").alias("_t3"), F.lit(None).cast("timestamp_ntz").alias("_t4"),
    )
    w = Window.partitionBy(*RUN).orderBy(
        "_rank", "ts", "condition", "temp_celsius", "hour_pos", "_t1", "_t2", "_t3", "_t4"
    )
    return (
        h.unionByName(f)
        .withColumn("pos", F.row_number().over(w))
        .drop("_rank", "_t1", "_t2", "_t3", "_t4")
    )


def snow_cover(timeline: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Snow score of each forecast row from the timeline rows before it: ``snow_lookback_rows``, or those of ``snow_lookback_hours``.

    Each row carries the sum and count of the non-null temperatures of all
    earlier rows of its run; the frame fetches that pair at the earliest snow
    row in the look-back, and the difference is the sum and count from there
    to the previous row. The mean test is ``sum < 10 * count`` in whole numbers.

    A look-back in hours covers the rows of earlier times, however dense they are.
    There, forecast rows of hours that were observed as well don't count.
    """
    t, snow = F.rint(F.col("temp_celsius") * PER_DEGREE).try_cast("bigint"), F.lower(F.col("condition")).contains("snow")
    if cfg.snow_lookback_hours is None:
        at = "pos"
        w_run = Window.partitionBy(*RUN).orderBy(at)
        prior = w_run.rowsBetween(Window.unboundedPreceding, -1)
        look = w_run.rowsBetween(-cfg.snow_lookback_rows, -1)
    else:
        observed = F.max((F.col("source") == "history").cast("int")).over(Window.partitionBy(*RUN, F.date_trunc("hour", "ts")))
        timeline = timeline.withColumn("_counts", (F.col("source") == "history") | (observed == 0))
        t, snow = F.when(F.col("_counts"), t), snow & F.col("_counts")
        at, second = "ts", F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("ts"))
        w_run = Window.partitionBy(*RUN).orderBy(second)
        prior = w_run.rangeBetween(Window.unboundedPreceding, -1)
        look = w_run.rangeBetween(-3600 * cfg.snow_lookback_hours, -1)
    base = timeline.withColumns(
        {"_s": F.coalesce(F.sum(t).over(prior), F.lit(0)), "_c": F.count(t).over(prior), "_snow": snow}
    )
    first = F.min(F.when(F.col("_snow"), F.struct(F.col(at), F.col("_s"), F.col("_c")))).over(look)
    scored = base.withColumn("_first", first)
    s = F.col("_s") - F.col("_first._s")
    c = F.col("_c") - F.col("_first._c")
    score = F.when(
        F.col("_first").isNotNull() & (c > 0) & (s < F.lit(round(cfg.snow_max_mean_celsius * PER_DEGREE)) * c), F.lit(1)
    ).otherwise(F.lit(0))
    return scored.filter(F.col("source") == "forecast").select(
        *RUN, "ts", "hour_pos", score.cast("int").alias("snow_score")
    )


def with_scores(flagged: DataFrame, snow: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Adds the snow, rain, cloud and moon scores to the flagged run hours.

    ``snow`` holds one score per run hour position (``hour_pos``), so it
    joins back one to one even when a day has several sky rows.
    """
    s = snow.select(*RUN, "hour_pos", "snow_score")
    return flagged.join(s, [*RUN, "hour_pos"], "left").withColumns(
        {
            "snow_score": F.coalesce(F.col("snow_score"), F.lit(0)),
            "rain_score": rain_score("precip_mm"),
            "cloud_score": cloud_score("cloud_cover_percent"),
            "moon_score": moon_score(cfg),
        }
    )
