"""Recommended intensity per zone and hour, its explanation, savings and CO2.

Every run hour is scored once, before the fan-out to zones; the zone-hour
grid then only adds the event term, the only one that depends on the zone.
All terms are column expressions in one projection, so scoring adds no
shuffle beyond the joins that build the grid.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lightplan.config import PlanConfig
from lightplan.functions.joins import distinct_rows, gather, lookup_join, spread_lookup_join

RUN = ["site_id", "run_date"]
GRID_KEY = ["site_id", "run_date", "zone", "ts"]


def zone_hour_grid(hour_scores: DataFrame, zones: DataFrame) -> DataFrame:
    """Every scored run hour crossed with the lamp-bearing zones of its site.

    ``zones`` has one row per (site_id, zone) with ``lamp_count``; it is a
    per-site lookup joined as described in ``lookup_join``, so the run hours
    of a large site never pile up in one task.
    """
    return lookup_join(hour_scores, zones, on=["site_id"], how="inner")


def attach_events(grid: DataFrame, event_counts: DataFrame) -> DataFrame:
    """Each zone-hour with the number of events there; NULL (not 0) where there are none."""
    counts = event_counts.select(*GRID_KEY, "event_count")
    return grid.join(counts, GRID_KEY, "left")


def _terms(cfg: PlanConfig) -> list[tuple[str, F.Column, F.Column]]:
    """(factor, applies, delta) for each enabled term, in explanation order."""
    w = cfg.factor_weight
    terms = [
        ("event", F.coalesce(F.col("event_count") > 0, F.lit(False)), F.lit(cfg.event_boost)),
    ]
    if cfg.enabled("light_price"):
        terms.append(("light_price", F.col("upper_light_price_mean"), -w * F.col("price_score")))
    if cfg.enabled("moon"):
        terms.append(("moon", F.col("is_night"), -w * F.col("moon_score")))
    if cfg.enabled("snow"):
        terms.append(("snow", F.col("snow_score") != 0, -w * F.col("snow_score")))
    if cfg.enabled("rain"):
        terms.append(("rain", F.col("rain_score") != 0, w * F.col("rain_score")))
    if cfg.enabled("cloud"):
        terms.append(("cloud", F.col("cloud_score") != 0, w * F.col("cloud_score")))
    # Adding 0.0 turns a negative zero (for example -10 * 0.0) into 0.0.
    return [(name, F.coalesce(cond, F.lit(False)), (delta + F.lit(0.0)).cast("double")) for name, cond, delta in terms]


def _recommended(cfg: PlanConfig) -> F.Column:
    """Base intensity with every applicable term, capped at the base; 0 in unlit hours."""
    base = F.lit(cfg.base_intensity)
    total = base
    for _, applies, delta in _terms(cfg):
        total = total + F.when(applies, delta).otherwise(F.lit(0.0))
    return F.when(F.col("needs_artif_light"), F.least(total, base)).otherwise(F.lit(0.0))


def _real(cfg: PlanConfig) -> F.Column:
    return F.when(F.col("needs_artif_light"), F.lit(cfg.base_intensity)).otherwise(F.lit(0.0))


def recommend_intensity(zone_hours: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Adds ``real_intensity`` and ``recommended_intensity`` to scored zone-hours; both are 0 in unlit hours."""
    return zone_hours.withColumns({"real_intensity": _real(cfg), "recommended_intensity": _recommended(cfg)})


def factor_savings(zone_hours: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """What each enabled factor but events is worth to a site: its savings over all runs, with the factor and without it.

    All variants are scored in one pass over the zone-hours and summed together.
    """
    factors = [f for f in cfg.factors if f != "event"]
    saved = lambda c: F.sum(_real(cfg) - _recommended(c))
    without = {f: replace(cfg, factors=tuple(x for x in cfg.factors if x != f)) for f in factors}
    sums = zone_hours.groupBy("site_id").agg(saved(cfg).alias("savings"), *[saved(c).alias(f) for f, c in without.items()])
    rows = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("savings_without")) for f in factors])
    return sums.select("site_id", "savings", F.explode(rows).alias("f")).select("site_id", "f.factor", "savings", "f.savings_without")


def monthly_savings(recs: DataFrame, prices: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Energy, money and CO2 that a site's plans save per month over all its lamps.

    An hour that two runs planned counts once, as the later run has it. Hours
    without a price save energy but no money. The zone-hours are gathered by site
    and hour once, and all that follows is done there, in parts of even size.
    """
    mean = lambda c: F.avg(c).alias(c)
    hours = gather(recs.select(*GRID_KEY, "real_intensity", "recommended_intensity", "lamp_count"), "site_id", "ts")
    hours = hours.groupBy(*GRID_KEY).agg(mean("real_intensity"), mean("recommended_intensity"), F.first("lamp_count").alias("lamp_count"))
    latest = F.max_by(F.struct("real_intensity", "recommended_intensity", "lamp_count"), "run_date").alias("h")
    hours = hours.groupBy("site_id", "zone", "ts").agg(latest)
    kwh = lambda c: F.col("h.lamp_count") * cfg.lamp_kw * cfg.hours_per_slot * F.col(f"h.{c}") / 100
    hours = hours.select("site_id", "ts", kwh("real_intensity").alias("real"), kwh("recommended_intensity").alias("planned"))
    price = distinct_rows(prices, "site_id", "ts").groupBy("site_id", "ts").agg(F.avg("price_kwh").alias("price"))
    saved = F.col("real") - F.col("planned")
    return hours.join(price, ["site_id", "ts"], "left").groupBy("site_id", F.trunc("ts", "month").alias("month")).agg(
        F.sum("real").alias("real_kwh"), F.sum("planned").alias("recommended_kwh"),
        F.sum(saved * F.coalesce("price", F.lit(0.0))).alias("cost_saved"), F.sum(saved * cfg.co2_kg_per_kwh).alias("co2_saved"),
    )


def lamp_schedules(recs: DataFrame, lamps: DataFrame) -> DataFrame:
    """The dimming schedule of every lamp: its periods of constant intensity in each run, 0 being daylight.

    Lamps of a zone burn alike, so periods are found per zone. They travel to its
    lamps as one list, and the lamps of a large zone are dealt over many tasks. A
    gap between planned hours ends a period; a repeated lamp record counts once.
    """
    hours = recs.groupBy(*GRID_KEY).agg(F.round(F.avg("recommended_intensity"), 6).alias("intensity"))
    in_order = Window.partitionBy(*RUN, "zone").orderBy("ts")
    hour = F.expr("INTERVAL 1 HOUR")
    goes_on = (F.lag("ts").over(in_order) + hour == F.col("ts")) & (F.lag("intensity").over(in_order) == F.col("intensity"))
    hours = hours.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(in_order))
    periods = hours.groupBy(*RUN, "zone", "period", "intensity").agg(F.min("ts").alias("start_ts"), (F.max("ts") + hour).alias("end_ts"))
    listed = periods.groupBy("site_id", "zone").agg(F.collect_list(F.struct("run_date", "start_ts", "end_ts", "intensity")).alias("periods"))
    lamp = ["site_id", "node_id", "ebox_id", "zone"]
    timed = spread_lookup_join(lamps.select(*lamp).distinct(), listed, ["site_id", "zone"], "node_id", "inner").select(*lamp, F.inline("periods"))
    return timed.select("site_id", "run_date", "node_id", "ebox_id", "zone", "start_ts", "end_ts", "intensity")


def plan_revisions(before: DataFrame, after: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone-hours whose recommended intensity in ``after`` differs from ``before``, or that only ``after`` has.

    Both plans come as ``hour_intensities`` and are compared hour by hour. They fan out to
    the lamp-bearing ``zones`` of a site once, together, and unchanged zone-hours end there.
    """
    name = lambda plan, when: plan.select(*RUN, "ts", *[F.col(c).alias(f"{c}_{when}") for c in ("quiet", "busy", "event_zones")])
    both = zone_hour_grid(name(after, "after").join(name(before, "before"), [*RUN, "ts"], "left"), zones)
    for when in ("before", "after"):
        has_event = F.coalesce(F.array_contains(f"event_zones_{when}", F.col("zone")), F.lit(False))
        both = both.withColumn(f"intensity_{when}", F.when(has_event, F.col(f"busy_{when}")).otherwise(F.col(f"quiet_{when}")))
    changed = F.col("intensity_before").isNull() | (F.abs(F.col("intensity_after") - F.col("intensity_before")) > 1e-6)
    return both.where(changed).select(*GRID_KEY, "intensity_before", "intensity_after")


def hour_intensities(hour_scores: DataFrame, event_hours: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """What a plan recommends in each run hour: ``quiet`` in zones without events, ``busy`` in its ``event_zones``.

    Events are all that sets the zones of a site apart, so these two say the
    intensity of every zone. Rows of the same hour are averaged.
    """
    scored = recommend_intensity(hour_scores.withColumn("event_count", F.explode(F.array(F.lit(0), F.lit(1)))), cfg)
    mean = lambda events: F.avg(F.when(F.col("event_count") == events, F.col("recommended_intensity")))
    hours = scored.groupBy(*RUN, "ts").agg(mean(0).alias("quiet"), mean(1).alias("busy"))
    busy = event_hours.groupBy(*RUN, "ts").agg(F.collect_set("zone").alias("event_zones"))
    return hours.join(busy, [*RUN, "ts"], "left")


def explain_recommendation(recs: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Adds ``factors`` (factor, signed delta before the cap) and a readable ``explanation``."""
    items = [
        F.when(applies, F.struct(F.lit(name).alias("factor"), delta.alias("delta")))
        for name, applies, delta in _terms(cfg)
    ]
    daylight = F.array(F.struct(F.lit("daylight").alias("factor"), F.lit(0.0).alias("delta")))
    factors = F.when(F.col("needs_artif_light"), F.array_compact(F.array(*items))).otherwise(daylight)
    text = F.array_join(
        F.transform(
            F.col("factors"),
            lambda x: F.concat_ws(" ", x["factor"], F.format_string("%+.2f", F.round(x["delta"], 2))),
        ),
        "; ",
    )
    return recs.withColumn("factors", factors).withColumn("explanation", text)


def hourly_savings(recs: DataFrame) -> DataFrame:
    """Intensity saved, in percentage points: real minus recommended, never negative."""
    return recs.withColumn("savings", F.col("real_intensity") - F.col("recommended_intensity"))


def co2_by_zone_hour(recs: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """CO2 in kg for one lamp at the real and at the recommended intensity, and the difference."""
    def co2(c):
        # lamps * kW * intensity / 100 * hours * kg per kWh
        return F.lit(1.0) * cfg.lamp_kw * F.col(c) / 100.0 * cfg.hours_per_slot * cfg.co2_kg_per_kwh

    return recs.withColumns(
        {"real_co2": co2("real_intensity"), "recommended_co2": co2("recommended_intensity")}
    ).withColumn("co2_saved", F.col("real_co2") - F.col("recommended_co2"))


def _zone_and_total(df: DataFrame, sums: dict[str, F.Column]) -> DataFrame:
    """Per (run, zone) sums plus one total row per run, in a single grouping-sets aggregate.

    Partial aggregation happens map-side before the shuffle, so a run with
    many zone-hours sends one partial row per zone and task.
    """
    aggs = [expr.alias(name) for name, expr in sums.items()]
    g = df.groupingSets([[*RUN, "zone"], RUN], *RUN, "zone").agg(
        *aggs, F.grouping("zone").alias("_gz")
    )
    return g.select(
        *RUN,
        F.when(F.col("_gz") == 1, F.lit("total")).otherwise(F.lit("zone")).alias("level"),
        F.when(F.col("_gz") == 1, F.lit(None).cast("string")).otherwise(F.col("zone")).alias("zone"),
        *sums.keys(),
    )


def savings_summary(savings: DataFrame) -> DataFrame:
    """Savings summed per run and zone (level 'zone') and per run (level 'total', zone NULL)."""
    return _zone_and_total(savings, {"zone_savings": F.sum("savings")})


def co2_savings_summary(co2: DataFrame) -> DataFrame:
    """CO2 saved per run and zone for one lamp and for all the zone's lamps, plus run totals."""
    return _zone_and_total(
        co2,
        {
            "co2_saved_one_lamp": F.sum("co2_saved"),
            "co2_saved_all_lamps": F.sum(F.col("co2_saved") * F.col("lamp_count")),
        },
    )


def intensity_series(recs: DataFrame) -> DataFrame:
    """Mean real and recommended intensity per site, zone and clock hour, over all runs."""
    return recs.groupBy("site_id", "zone", "ts").agg(
        F.avg("real_intensity").alias("mean_real"),
        F.avg("recommended_intensity").alias("mean_recommended"),
    ).select(
        "site_id", "zone", "ts", F.substring(F.col("ts").cast("string"), 1, 13).alias("hour_label"),
        "mean_real", "mean_recommended",
    )
