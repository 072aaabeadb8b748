"""The daily job: read the raw feeds, plan every run, write the outputs.

``run_daily`` writes, under ``out_dir``: the lamp table, the clean weather,
forecast and price feeds with their quarantined rows, the events without a
position, the per-zone-hour lighting plan and the savings summaries. Each output replaces only the
partitions (sites, dates, runs) it writes, so rerunning a day is safe. The
plan is written once and the summaries are computed from the written table,
which also cuts the lineage: a lost executor never forces the whole plan to
be recomputed.

``read_pages`` reads the stored pages back into feed rows and keeps what it
could not read beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lightplan.config import PlanConfig
from lightplan.operators import clean, extract, portal, scoring
from lightplan.plans.daily import DailyPlan
from lightplan.plans.scope import RUN
from lightplan.sources import sinks
from lightplan.sources.tables import Feeds

# Readers of stored pages that give (rows, rejects), by the name of their output.
PAGE_READERS = {
    "price_rows": extract.extract_prices,
    "weather_history_rows": extract.extract_weather_history,
    "weather_forecast_rows": extract.extract_weather_forecast,
    "event_table_rows": extract.extract_event_table,
    "event_records": extract.parse_event_records,
    "sun_rows": portal.extract_sun_times,
    "moon_rows": portal.extract_moon_times,
    "moon_phase_rows": portal.extract_moon_phases,
}


def run_daily(
    spark: SparkSession, feeds_dir: str, out_dir: str, cfg: PlanConfig = PlanConfig(), runs: DataFrame | None = None
) -> dict[str, str]:
    """Plan the ``runs`` (``site_id``, ``run_date``; by default all) under ``feeds_dir`` and write the outputs under ``out_dir``; returns the paths."""
    raw = DailyPlan(spark, feeds_dir, cfg, runs=runs)
    f = raw.feeds
    out = {name: f"{out_dir.rstrip('/')}/{name}" for name in (
        "lamps", "weather_history", "weather_history_rejects", "weather_forecast", "weather_forecast_rejects",
        "prices", "prices_rejects", "unlocated_events", "lighting_plan", "savings_summary", "co2_savings_summary",
    )}

    sinks.write_lamps(raw.lamps, out["lamps"])
    # Every later step reads the written lamp table: the lamps are classified
    # once, and a lost executor does not send the plan back to the raw export.
    lamps = spark.read.parquet(out["lamps"]).select("node_id", "site_id", "ebox_id", "lat", "lon", "zone")
    if runs is not None:
        lamps = lamps.join(runs.select("site_id").distinct(), "site_id", "left_semi")
    plan = DailyPlan(spark, feeds_dir, cfg, lamps=lamps, runs=runs)
    obs, obs_bad = clean.clean_weather_history_parts(f.weather_obs)
    sinks.write_observations(obs, out["weather_history"])
    sinks.write_partitions(obs_bad, out["weather_history_rejects"], ["site_id", "page_date"])
    fc, fc_bad = clean.clean_weather_forecast_parts(f.weather_fcst)
    sinks.write_forecast(fc, out["weather_forecast"])
    sinks.write_partitions(fc_bad, out["weather_forecast_rejects"], ["run_date", "site_id"])
    pr, pr_bad = clean.clean_prices_parts(f.price_quotes)
    sinks.write_prices(pr, out["prices"])
    sinks.write_partitions(pr_bad, out["prices_rejects"], ["site_id", "price_date"])

    sinks.write_partitions(plan.unlocated_events, out["unlocated_events"], ["listing_date", "site_id"])
    sinks.write_by_zone(plan.lighting_plan, out["lighting_plan"], ["ts"])
    written = spark.read.parquet(out["lighting_plan"])
    if runs is not None:
        written = written.join(runs.select(*RUN).distinct(), RUN, "left_semi")
    sinks.write_by_run(scoring.savings_summary(written), out["savings_summary"], ["level", "zone"])
    sinks.write_by_run(scoring.co2_savings_summary(written), out["co2_savings_summary"], ["level", "zone"])
    return out


def read_pages(spark: SparkSession, feeds_dir: str, out_dir: str) -> dict[str, str]:
    """Read every stored page and write its rows and, as ``<name>_rejects``, its misfits by site; returns the paths."""
    f = Feeds(spark, feeds_dir)
    pages = f.feed_pages.unionByName(f.portal_pages)
    out = {}
    for name, read in PAGE_READERS.items():
        for part, rows in zip((name, f"{name}_rejects"), read(pages)):
            out[part] = f"{out_dir.rstrip('/')}/{part}"
            sinks.write_partitions(rows, out[part], ["site_id"], ["page_id"])
    return out
