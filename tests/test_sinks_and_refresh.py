"""Outputs replace only what they write; the streaming refresh equals the batch plan after late data."""

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from lightplan.jobs import PAGE_READERS, read_pages, run_daily
from lightplan.operators import events
from lightplan.plans import queries as Q
from lightplan.plans.daily import DailyPlan

TABLES = ("lamp_nodes", "zone_maps", "weather_obs", "weather_fcst", "price_quotes", "sun_days", "moon_days",
          "lunations", "gazetteer", "city_events", "feed_pages", "phrase_translations")


def _feeds_as_folders(src: Path, hold_out_day: str | None = None) -> tuple[str, Path]:
    """Copies the feed tables into folders of Parquet files; optionally holds back one day of prices."""
    d = Path(tempfile.mkdtemp(prefix="lightplan-feeds-", dir="/tmp"))
    late = None
    for t in TABLES:
        (d / f"{t}.parquet").mkdir()
        table = pq.read_table(src / f"{t}.parquet")
        if t == "price_quotes" and hold_out_day:
            mask = table.column("price_date").to_pandas().astype(str) == hold_out_day
            late = table.filter(mask.to_numpy())
            table = table.filter((~mask).to_numpy())
        pq.write_table(table, d / f"{t}.parquet" / "part-0.parquet")
    if late is not None:
        late_file = d / "late.parquet"
        pq.write_table(late, late_file)
    return str(d), d / "late.parquet"


def test_daily_job_round_trip_and_rerun(spark, data_root, tmp_out):
    d = str(data_root / "sf0.001")
    out = run_daily(spark, d, tmp_out)
    plan = spark.read.parquet(out["lighting_plan"])
    n = plan.count()
    assert n == Q.lighting_plan(spark, d).count()
    run_daily(spark, d, tmp_out)
    assert spark.read.parquet(out["lighting_plan"]).count() == n
    summary = spark.read.parquet(out["savings_summary"])
    totals = summary.groupBy("site_id", "run_date").agg(
        F.sum(F.when(F.col("level") == "zone", F.col("zone_savings"))).alias("zones"),
        F.sum(F.when(F.col("level") == "total", F.col("zone_savings"))).alias("total"),
    )
    assert totals.filter(F.abs(F.col("zones") - F.col("total")) > 1e-6).count() == 0


def test_csv_and_zone_documents_read_back(spark, data_root, tmp_out):
    from lightplan.sources import exchange
    from lightplan.sources.tables import read_table

    d = str(data_root / "sf0.001")
    obs = read_table(spark, d, "weather_obs")
    # Written with shuffled column order and an extra index column, as exported files may be.
    shuffled = obs.select(F.lit(1).alias("_c0"), *reversed(obs.columns))
    shuffled.write.option("header", True).option("escape", '"').csv(f"{tmp_out}/obs")
    back = exchange.read_feed_csv(spark, f"{tmp_out}/obs", "weather_obs")
    assert same_rows(spark_rows(back), spark_rows(obs))

    zm = read_table(spark, d, "zone_maps").collect()
    for r in zm:
        with open(f"{tmp_out}/zones_{r.site_id}.json", "w", encoding="utf-8") as fh:
            fh.write(r.zones_json)
    docs = exchange.read_zone_documents(spark, f"{tmp_out}/zones_*.json")
    assert sorted((r.site_id, r.zones_json) for r in docs.collect()) == sorted((r.site_id, r.zones_json) for r in zm)


def test_chosen_runs_equal_the_same_rows_of_the_full_plan(spark, data_root, tmp_out):
    d = str(data_root / "sf0.001")
    full = Q.lighting_plan(spark, d)
    full.select("site_id", "run_date").distinct().orderBy("run_date", "site_id").limit(3).write.parquet(f"{tmp_out}/runs")
    runs = spark.read.parquet(f"{tmp_out}/runs")
    chosen = DailyPlan(spark, d, runs=runs)
    assert runs.count() == 3
    assert same_rows(spark_rows(chosen.lighting_plan), spark_rows(full.join(runs, ["site_id", "run_date"], "left_semi").select(full.columns)))
    models = chosen.price_history.groupBy("site_id", "run_date").count()
    assert same_rows(spark_rows(models), spark_rows(DailyPlan(spark, d).price_history.join(runs, ["site_id", "run_date"], "left_semi").groupBy("site_id", "run_date").count()))


def test_page_rows_and_rejects_are_written(spark, data_root, tmp_out):
    out = read_pages(spark, str(data_root / "odd"), tmp_out)
    assert set(out) == {n + end for n in PAGE_READERS for end in ("", "_rejects")}
    sizes = {name: spark.read.parquet(out[name]).count() for name in ("weather_history_rows", "weather_history_rows_rejects", "event_records", "event_records_rejects", "moon_rows_rejects")}
    assert all(sizes.values()), sizes
    read_pages(spark, str(data_root / "odd"), tmp_out)
    assert sizes == {name: spark.read.parquet(out[name]).count() for name in sizes}


def test_calendar_events_belong_to_up_to_two_runs(spark):
    entries = [(7, 1, 1, 1, "2024-02-11", "two runs"), (7, 1, 2, 1, "2024-02-13", "none"), (7, 1, 3, 1, None, "no date"), (7, 2, 1, 1, "2024-02-10", "one"), (7, 2, 1, 1, "2024-02-10", "one")]
    calendar = spark.createDataFrame(entries, "page_id long, site_id long, link_pos int, sub int, day string, title string").selectExpr("*", "date(day) AS event_date")
    runs = spark.createDataFrame([(1, "2024-02-10"), (1, "2024-02-11"), (2, "2024-02-10"), (2, "2024-02-10")], "site_id long, day string").selectExpr("site_id", "date(day) AS run_date")
    got = sorted((r.site_id, r.run_date.day, r.event_title) for r in events.clean_calendar_events(calendar, runs).collect())
    assert got == [(1, 10, "two runs"), (1, 11, "two runs"), (2, 10, "one"), (2, 10, "one")]


def test_sampled_events_reach_the_plan(spark, data_root):
    from lightplan.config import PlanConfig

    d = str(data_root / "sf0.001")
    most = lambda k: DailyPlan(spark, d, PlanConfig(sample_k=k)).event_hours.groupBy("site_id", "run_date", "zone").agg(F.countDistinct("card_id").alias("n")).agg(F.max("n")).first()[0]
    assert most(1) == 1 < most(None)
