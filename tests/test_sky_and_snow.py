"""Moonlit hours, phases that share a day, and the snow look-back in hours, against plain Python on made-up rows."""

import datetime as dt
import random
import re

from lightplan.functions.joins import distinct_rows
from lightplan.config import PlanConfig
from lightplan.operators import clean, context
from lightplan.plans import daily
from lightplan.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 2, 10)
HOUR = dt.timedelta(hours=1)


def test_first_phase_of_a_cycle_wins_a_shared_day(spark):
    rows = [(1, 2024, "10 Feb", "10 Feb", "12 Feb", None), (2, 2024, None, None, None, "12 Feb"), (3, 2024, None, None, None, "13 Feb")]
    cycles = spark.createDataFrame(rows, "lunation_no int, year int, new_moon string, first_quarter string, full_moon string, third_quarter string")
    got = {r.day.day: r.moon_phase for r in clean.moon_phase_days(cycles).collect()}
    assert got == {10: "New Moon", 11: "New Moon", 12: "Full Moon", 13: "Third Quarter"}


def test_moon_is_up_from_rise_to_set_across_midnight(spark):
    # Up for 12 hours of every 24 hours and 50 minutes: some days have no rise, some have no set.
    up, rise = [], DAY - dt.timedelta(days=1, minutes=25)
    while rise < DAY + dt.timedelta(days=40):
        up.append((rise, rise + 12 * HOUR))
        rise += dt.timedelta(hours=24, minutes=50)
    clock = lambda times, day: next((f"{t:%H:%M}" for t in times if t.date() == day), "-")
    rows = []
    for i in range(40):
        day = (DAY + dt.timedelta(days=i)).date()
        if i != 20:  # a day that the feed lacks
            rise, down = clock([a for a, _ in up], day), clock([b for _, b in up], day)
            left = rise != "-" and (down == "-" or rise < down)
            rows.append((7, day, rise if left else "-", down, "-" if left else rise))
    moon = spark.createDataFrame(rows + rows[:2], "site_id long, day date, moonrise_left string, moonset string, moonrise_right string")
    assert any(r[3] == "-" for r in rows) and any(r[2] == r[4] == "-" for r in rows)
    hours = [DAY + i * HOUR for i in range(24 * 40) if i // 24 != 20]
    ctx = spark.createDataFrame([(7, t.date(), t) for t in hours], "site_id long, run_date date, ts timestamp_ntz")
    facts = "civil_start_min int, civil_end_min int, moonset_min int, moonrise_min int, sunset_min int, sunrise_min int, moon_phase string"
    sky = spark.createDataFrame([(7, r[1], r[1], *[None] * 7) for r in rows], f"site_id long, run_date date, day date, {facts}")
    got = {r.ts: r.is_night for r in context.with_sky_flags(ctx, sky, clean.moon_up_spans(moon)).collect()}
    assert got == {t: any(a <= t < b for a, b in up) for t in hours}


def test_snow_within_hours_on_rows_of_any_density(spark):
    rng = random.Random(9)
    rows = []
    for run in range(12):
        now = DAY + dt.timedelta(days=run)
        minutes = 30 if run % 2 else 60
        times = [("history", now - dt.timedelta(minutes=minutes * i)) for i in range(100 * 60 // minutes)] + [("forecast", now + HOUR * i) for i in range(-3, 28)]
        for pos, (source, t) in enumerate(sorted(times, key=lambda x: (x[0] == "forecast", x[1])), 1):
            rows.append((1, now.date(), source, t, rng.choice(["Snow", *["Fair"] * 80, None]), rng.choice([None, 9.0, 9.9, 10.0, 10.1, 11.0]), pos, pos))
    timeline = spark.createDataFrame(rows, "site_id long, run_date date, source string, ts timestamp_ntz, condition string, temp_celsius double, hour_pos int, pos int")
    want = {}
    for _, run, source, t, _, _, pos, _ in rows:
        if source == "forecast":
            mine = [r for r in rows if r[1] == run]
            observed = {r[3].replace(minute=0) for r in mine if r[2] == "history"}
            before = [r for r in mine if t - 72 * HOUR <= r[3] < t and (r[2] == "history" or r[3] not in observed)]
            start = min((r[3] for r in before if r[4] == "Snow"), default=None)
            known = [round(r[5] * 10) for r in before if start and r[3] >= start and r[5] is not None]
            want[run, pos] = int(bool(known) and sum(known) < 100 * len(known))
    got = {(r.run_date, r.hour_pos): r.snow_score for r in context.snow_cover(timeline, PlanConfig(snow_lookback_hours=72)).collect()}
    assert got == want and set(want.values()) == {0, 1}


def test_repeats_are_dropped_in_as_many_tasks_as_shuffles_have(spark):
    # Alike rows take little room when compressed, yet must not be gathered into fewer tasks.
    rows = spark.range(2000).selectExpr("id % 100 AS site_id", "id % 50 AS ts")
    kept = distinct_rows(rows, "site_id", "ts")
    assert kept.count() == 100
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _feeds(spark, folder, sites):
    """Made-up forecasts, prices and observations of one run per site; it snowed in the hour before."""
    rows = spark.range(sites).selectExpr("id AS site_id", "date'2024-02-10' AS day", "timestamp_ntz'2024-02-10 12:00:00' AS fetched_at")
    cells = {c: "'30 x'" for c in ("temp_text", "humidity_text", "precip_text", "precip_chance_text", "cloud_cover_text", "pressure_text")}
    made = {
        "weather_fcst": {"run_date": "day", "page_date": "day", "hour_text": "'9:00 pm'", "condition": "'Fair'", **cells},
        "weather_obs": {"page_date": "day", "hour_text": "'8:00 PM'", "condition": "'Snow'", **cells},
        "price_quotes": {"price_date": "day", "hour_range": "'21:00 - 22:00'", "price_text": "'0.1 x'"},
    }
    for name, values in made.items():
        columns = [f"CAST({values.get(f.name, f.name if f.name in rows.columns else 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS[name]]
        rows.selectExpr(*columns).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_more_runs_make_more_tasks_for_the_timeline_and_snow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "FORECAST_ROWS_PER_TASK", 10)
    plan = daily.DailyPlan(spark, _feeds(spark, tmp_path, 300))
    for table in (plan.weather_timeline, plan.snow_cover):
        shuffles = re.findall(r"hashpartitioning\(site_id#\d+L, run_date#\d+, (\d+)\), REPARTITION", table._jdf.queryExecution().executedPlan().toString())
        assert shuffles == ["30", "30"]
    assert {r.snow_score for r in plan.snow_cover.collect()} == {1} and plan.weather_timeline.count() == 600


def test_hour_texts_are_read_once_per_row(spark, tmp_path):
    plan = daily.DailyPlan(spark, _feeds(spark, tmp_path, 3)).hourly_context._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(hour_text") == 3  # hour, minute and half of the day
