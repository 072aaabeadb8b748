"""Price history, split and forecast checked by their laws on the small tables."""

import re

import numpy as np
from pyspark.sql import functions as F

from lightplan.operators import forecast
from lightplan.plans import queries as Q


def test_split_share_and_stability(spark, data_root):
    d = str(data_root / "sf0.01")
    split = Q.price_split(spark, d)
    n = split.count()
    share = split.filter("is_test").count() / n
    assert n >= 1000 and abs(share - 0.2) <= 0.02
    again = Q.price_split(spark, d).repartition(3, "price_date")
    assert split.exceptAll(again).count() == 0


def test_history_covers_thirty_days_with_rebuilt_labels(spark, data_root):
    h = Q.price_history(spark, str(data_root / "sf0.001"))
    bad = h.filter(
        (F.datediff("run_date", "price_date") < 0) | (F.datediff("run_date", "price_date") > 29)
    ).count()
    assert bad == 0
    labels = {r.hour_range for r in h.filter("hour_start = 23").select("hour_range").distinct().collect()}
    assert labels <= {"23:00 - 00:00"}


def test_forecast_beats_the_thirty_day_mean(spark, data_root):
    d = str(data_root / "sf0.01")
    fc = Q.forecast_prices(spark, d)
    assert fc.groupBy("site_id", "run_date").count().filter("count != 24").count() == 0
    actual = Q.clean_prices(spark, d).distinct().select("site_id", "ts", F.col("price_kwh").alias("actual"))
    hist_mean = Q.price_history(spark, d).groupBy("site_id", "run_date").agg(F.avg("price_kwh").alias("m"))
    j = fc.join(actual, ["site_id", "ts"]).join(hist_mean, ["site_id", "run_date"]).filter("actual IS NOT NULL")
    r = j.agg(
        F.sqrt(F.avg((F.col("price_kwh") - F.col("actual")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("m") - F.col("actual")) ** 2)).alias("mean"),
        F.count("*").alias("n"),
    ).first()
    assert r.n > 0 and r.model <= r.mean


def test_fill_missing_prices_uses_forecast_only_for_days_without_prices(spark, data_root):
    d = str(data_root / "sf0.01")
    filled = Q.fill_missing_prices(spark, d)
    per_day = filled.withColumn("day", F.to_date("ts")).groupBy("site_id", "run_date", "day").agg(
        F.countDistinct("source").alias("sources"),
        F.max(F.when(F.col("source") == "forecast", F.col("day") == F.date_add("run_date", 1))).alias("fc_next"),
    )
    assert per_day.filter("sources > 1").count() == 0
    assert per_day.filter("fc_next = false").count() == 0


def _quotes(spark, start="2024-02-01", days=40):
    """Made-up prices of one site that rise with the hour, for every hour of ``days`` days."""
    days = spark.range(days).selectExpr(f"date_add(date'{start}', int(id)) AS price_date")
    return days.selectExpr("1L AS site_id", "price_date", "explode(sequence(0, 23)) AS h").selectExpr("site_id", "price_date", "timestampadd(HOUR, h, CAST(price_date AS timestamp_ntz)) AS ts", "0.1 + h / 100D AS price_kwh")


def _models(spark, run_dates):
    runs = spark.createDataFrame([(1, d) for d in run_dates], "site_id long, d string").selectExpr("site_id", "date(d) AS run_date")
    history = forecast.price_history(runs, _quotes(spark).drop("price_date"))
    return runs, forecast.fit_price_models(forecast.price_split(forecast.price_features(history)))


def test_runs_of_a_month_are_fitted_in_one_group(spark):
    fitted = _models(spark, ["2024-03-01", "2024-03-02"])[1]
    assert re.search(r"FlatMapGroupsInPandas \[site_id#\d+L, month#\d+\]", fitted._jdf.queryExecution().optimizedPlan().toString())
    assert sorted(str(r.run_date) for r in fitted.collect()) == ["2024-03-01", "2024-03-02"]


def test_a_run_is_tuned_alike_alone_and_beside_others(spark):
    tuned = lambda *dates: [tuple(r) for r in forecast.tune_price_model(_models(spark, dates)[1]).orderBy("run_date").collect()]
    assert tuned("2024-03-01", "2024-03-02") == tuned("2024-03-01") + tuned("2024-03-02")


def test_forecast_follows_prices_that_rise_with_the_hour(spark):
    rows = forecast.forecast_prices(_models(spark, ["2024-03-01"])[1]).orderBy("ts").collect()
    assert [round(r.price_kwh, 2) for r in rows] == [round(0.1 + h / 100, 2) for h in range(24)]


def test_the_chosen_model_has_the_lowest_error(spark):
    chosen = forecast.select_price_model(_models(spark, ["2024-03-01", "2024-04-01"])[1]).collect()
    assert len(chosen) == 2
    for r in chosen:
        assert r.test_rmse == min(r.candidate_rmse.values()) and r.baseline_rmse == r.candidate_rmse["mean"]


def test_models_are_fitted_where_their_history_was_joined(spark):
    plan = _models(spark, ["2024-03-01"])[1]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("FlatMapGroupsInPandas") : plan.index("Join")]


def test_all_settings_of_a_model_are_scored_at_once(spark):
    hour, date = np.tile(np.arange(24) + 0.5, 10), np.repeat(np.arange(10), 24)
    x = forecast._hours(hour, date + 1.0, date)
    y = 0.1 + hour / 100 + date % 3 / 50
    for model in forecast.MODELS:
        known = forecast.Known(x, y)
        together = model.predict(known, model.grid, x)
        assert together.shape == (len(model.grid), len(y))
        for setting, row in zip(model.grid, together):
            assert np.allclose(model.predict(known, [setting], x)[0], row, rtol=1e-12)


def test_hours_of_all_runs_are_summed_at_once_and_in_order():
    rng, parts = np.random.default_rng(1), []
    for n in (1, 40, 700):
        hour = rng.integers(0, 24, n)
        parts.append(forecast.Known(forecast._hours(hour + 0.5, np.ones(n), np.zeros(n)), rng.random(n).round(5)))
    forecast.sum_hours(parts)
    for p in parts:
        n, total = p.by_hour
        assert n.sum() == len(p.y)
        assert total.tolist() == [np.add.reduce(p.y[p.x.hour == h]) for h in range(24)]
