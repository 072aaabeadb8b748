"""Typed, metric versions of the raw weather, price, sun, moon and lunation feeds.

Each cleaner is a single projection over its feed (plus a filter that moves
rows whose clock cannot be read to a quarantine frame), so it fuses into the
scan's whole-stage code and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightplan.functions import parsing as P


def _with_hour(rows: DataFrame) -> DataFrame:
    return rows.select(*rows.columns, P.once(P.at_minutes(F.col("page_date"), P.clock12_minutes("hour_text"))).alias("_ts"))


def _history_values(parsed: DataFrame, keep=()) -> DataFrame:
    numbers = P.first_numbers("temp_text", "humidity_text", "precip_text", "pressure_text")
    return parsed.withColumn("_numbers", numbers).select(
        "site_id",
        F.col("_ts").alias("ts"),
        P.fahrenheit_to_celsius(F.col("_numbers")[0]).alias("temp_celsius"),
        F.col("_numbers")[1].alias("humidity_percent"),
        P.inches_to_mm(F.col("_numbers")[2]).alias("precip_mm"),
        P.inhg_to_hpa(F.col("_numbers")[3]).alias("pressure_hpa"),
        F.lower("condition").alias("condition"),
        "fetched_at",
        *keep,
    )


def clean_weather_history_parts(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observations, quarantined raw rows whose hour does not parse)."""
    parsed = _with_hour(obs)
    ok = F.col("_ts").isNotNull()
    return _history_values(parsed.filter(ok)), parsed.filter(~ok).select(obs.columns)


def history_values(obs: DataFrame, keep=()) -> DataFrame:
    """Typed values of every history row, with ``ts`` NULL where the hour does not parse.

    ``keep`` names extra input columns carried through unchanged.
    """
    return _history_values(_with_hour(obs), keep)


def clean_weather_history(obs: DataFrame) -> DataFrame:
    """Typed observations: °C, %, mm, hPa, lower-case condition; repeats kept."""
    return clean_weather_history_parts(obs)[0]


def clean_weather_forecast_parts(fcst: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed, ok = _with_hour(fcst), F.col("_ts").isNotNull()
    numbers = P.first_numbers("temp_text", "humidity_text", "precip_text", "precip_chance_text", "cloud_cover_text", "pressure_text")
    good = parsed.filter(ok).withColumn("_numbers", numbers).select(
        "site_id",
        "run_date",
        F.col("_ts").alias("ts"),
        F.lower("condition").alias("condition"),
        P.fahrenheit_to_celsius(F.col("_numbers")[0]).alias("temp_celsius"),
        F.col("_numbers")[1].alias("humidity_percent"),
        P.inches_to_mm(F.col("_numbers")[2]).alias("precip_mm"),
        F.col("_numbers")[3].alias("precip_percent"),
        F.col("_numbers")[4].alias("cloud_cover_percent"),
        P.inhg_to_hpa(F.col("_numbers")[5]).alias("pressure_hpa"),
    )
    return good, parsed.filter(~ok).select(fcst.columns)


def clean_weather_forecast(fcst: DataFrame) -> DataFrame:
    """Typed hourly forecast per run, with rain chance and cloud cover."""
    return clean_weather_forecast_parts(fcst)[0]


def clean_prices_parts(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    start = P.clock24_minutes(F.regexp_extract("hour_range", r"(?U)^\s*(\S+)", 1))
    parsed = quotes.select(*quotes.columns, P.once(P.at_minutes(F.col("price_date"), start)).alias("_ts"))
    ok = F.col("_ts").isNotNull()
    good = parsed.filter(ok).select("site_id", F.col("_ts").alias("ts"), P.first_number("price_text").alias("price_kwh"), "fetched_at")
    return good, parsed.filter(~ok).select(quotes.columns)


def clean_prices(quotes: DataFrame) -> DataFrame:
    """Price per site and hour start; the end of the range (which may read 24:00) is ignored."""
    return clean_prices_parts(quotes)[0]


def clean_sun_times(sun: DataFrame) -> DataFrame:
    """Sunrise, sunset and civil twilight as minutes since midnight; day length in hours."""
    return sun.select(
        "site_id",
        "day",
        P.clock24_minutes("sunrise").alias("sunrise_min"),
        P.clock24_minutes("sunset").alias("sunset_min"),
        P.clock24_minutes("start_civil_twilight").alias("civil_start_min"),
        P.clock24_minutes("end_civil_twilight").alias("civil_end_min"),
        P.duration_hours("length", 4).alias("sun_hours"),
    )


def clean_moon_times(moon: DataFrame) -> DataFrame:
    """Moonrise (left column, else right), moonset, their clock difference, illumination, distance.

    Days without a set or without any rise are dropped. The distance's comma
    is read as a decimal point, so the unit is thousands of km.
    """
    rise_txt = F.coalesce(F.nullif(F.trim("moonrise_left"), F.lit("-")), F.nullif(F.trim("moonrise_right"), F.lit("-")))
    set_txt = F.nullif(F.trim("moonset"), F.lit("-"))
    rise = P.clock24_minutes(rise_txt)
    sett = P.clock24_minutes(set_txt)
    out = moon.select(
        "site_id",
        "day",
        rise.alias("moonrise_min"),
        sett.alias("moonset_min"),
        (F.abs(rise - sett) / F.lit(60.0)).alias("moon_hours"),
        F.regexp_extract("illumination", r"^\s*([^%]*?)\s*%", 1).try_cast("double").alias("moon_illumination_percent"),
        F.translate(F.trim("distance_km"), ",", ".").try_cast("double").alias("moon_distance"),
    )
    return out.filter(F.col("moonrise_min").isNotNull() & F.col("moonset_min").isNotNull())


_PHASE_COLUMNS = (
    ("new_moon", "New Moon"),
    ("first_quarter", "First Quarter"),
    ("full_moon", "Full Moon"),
    ("third_quarter", "Third Quarter"),
)


def moon_phase_markers(lunations: DataFrame) -> DataFrame:
    """(day, moon_phase) for every readable phase cell; repeated markers once."""
    stacked = lunations.select(
        "year",
        F.explode(
            F.array(*[F.struct(F.col(c).alias("txt"), F.lit(p).alias("phase")) for c, p in _PHASE_COLUMNS])
        ).alias("m"),
    )
    day = F.try_to_date(F.concat_ws(" ", F.trim(F.col("m.txt")), F.col("year").cast("string")), "d MMM yyyy")
    return (
        stacked.select(day.alias("day"), F.col("m.phase").alias("moon_phase"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )


def moon_phase_days(lunations: DataFrame) -> DataFrame:
    """Each day from the first to the last marker gets the latest phase on or before it.

    Of different phases on one day, the one that comes first in a lunar cycle counts.
    The lunation table is global and fixed in size (a few markers per month),
    so the ordering window over all markers is a small single-partition step.
    """
    in_cycle = F.array_position(F.array(*[F.lit(phase) for _, phase in _PHASE_COLUMNS]), F.col("moon_phase"))
    per_day = moon_phase_markers(lunations).groupBy("day").agg(F.min_by("moon_phase", in_cycle).alias("moon_phase"))
    w = Window.orderBy("day")
    spans = per_day.withColumn("next_day", F.lead("day").over(w))
    days = F.when(
        F.col("next_day").isNull(), F.array(F.col("day"))
    ).otherwise(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1)))
    return spans.select(F.explode(days).alias("day"), "moon_phase")


def moon_up_spans(moon: DataFrame) -> DataFrame:
    """Per site and day, the ``spans`` (``start``, ``end``) in which the moon is above the horizon, some from or into the days beside it.

    A rise lasts until the next set. Where the days beside it are unknown, a set
    counts from its midnight on and a rise until the end of its day, so a day
    without a rise or without a set is still right. Days with neither have no row.
    """
    cells = F.array(*[F.struct(P.clock24_minutes(c).alias("minute"), F.lit(up).alias("up")) for c, up in (("moonrise_left", True), ("moonset", False), ("moonrise_right", True))])
    turns = moon.select("site_id", "day", F.explode(cells).alias("t")).where("t.minute IS NOT NULL")
    turns = turns.select("site_id", "day", P.at_minutes(F.col("day"), F.col("t.minute")).alias("at"), "t.up").distinct()
    w = Window.partitionBy("site_id").orderBy("at", "up")
    turns = turns.withColumns({f"{side}_{c}": move(c).over(w) for side, move in (("last", F.lag), ("next", F.lead)) for c in ("day", "at", "up")})
    set_follows = ~F.col("next_up") & (F.datediff("next_day", "day") <= 1)
    rise_known = F.col("last_up") & (F.datediff("day", "last_day") <= 1)
    midnight = lambda days: F.date_add("day", days).cast("timestamp_ntz")
    span = F.when(F.col("up"), F.struct(F.col("at").alias("start"), F.when(set_follows, F.col("next_at")).otherwise(midnight(1)).alias("end"))).when(
        ~F.coalesce(rise_known, F.lit(False)), F.struct(midnight(0).alias("start"), F.col("at").alias("end"))
    )
    spans = turns.select("site_id", span.alias("span")).where("span IS NOT NULL")
    days = F.sequence(F.to_date("span.start"), F.to_date("span.end"))
    return spans.select("site_id", F.explode(days).alias("day"), "span").groupBy("site_id", "day").agg(F.collect_list("span").alias("spans"))
