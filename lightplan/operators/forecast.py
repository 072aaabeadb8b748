"""Next-day electricity price forecast, one small model per run.

Each run (site, run date) trains on its own last 30 days of hourly prices,
so the work is a grouped map: Spark shuffles the price history by site and
month of the run, and every task fits the few models of each run with NumPy
inside ``applyInPandas``. A group is bounded by 31 runs x 30 days x 24 hours
(plus repeats), whatever the number of sites, so no group grows with the data.
Features are the hour (start + 0.5) and the day of month; the label is the
signed price.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lightplan.functions.joins import distinct_rows, gather

# The per-run fitting code and its model classes travel to the Python
# workers by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = ["site_id", "run_date"]
HISTORY_DAYS = 30
SPLIT_SEED = 42
TEST_SHARE = 0.2
_BUCKETS = 1_000_000
CV_FOLDS = 4


# -- history, features and split ------------------------------------------------------

def price_history(runs: DataFrame, clean_prices: DataFrame, days: int = HISTORY_DAYS, tasks: int | None = None) -> DataFrame:
    """Each run's clean prices dated run_date - (days - 1) .. run_date, exact repeats once.

    Runs and prices meet by site and ``month`` of the run, so a price is copied
    only to the few months it bears on, and the models of a month are fitted where
    its history was joined.
    """
    want = gather(runs.select(*RUN, F.trunc("run_date", "month").alias("month")), "site_id", "month", tasks=tasks)
    p = clean_prices.withColumn("price_date", F.to_date("ts"))
    first, last = F.trunc("price_date", "month"), F.date_add("price_date", days - 1)
    p = distinct_rows(p.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))), "site_id", "month", tasks=tasks)
    hour = F.hour("ts")
    label = F.format_string("%02d:00 - %02d:00", hour, F.pmod(hour + 1, F.lit(24)))
    return (
        want.join(p, ["site_id", "month"])
        .where(F.datediff("run_date", "price_date").between(0, days - 1))
        .select(*RUN, "month", "price_date", hour.cast("int").alias("hour_start"), label.alias("hour_range"), "price_kwh")
    )


def price_features(history: DataFrame) -> DataFrame:
    """Training rows: ``hour_feature`` = hour start + 0.5, ``day_of_month``, signed price as ``label``."""
    return history.filter(F.col("price_kwh").isNotNull()).select(
        *RUN, "month", "price_date",
        (F.col("hour_start") + F.lit(0.5)).alias("hour_feature"),
        F.dayofmonth("price_date").alias("day_of_month"),
        F.col("price_kwh").alias("label"),
    )


def price_split(features: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``is_test``: a seeded hash of the row's keys puts about ``test_share`` of rows in the test set.

    Membership depends only on the seed and the row's own key columns, so
    repartitioning the data or adding sites never moves a row.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), "site_id", "run_date", "price_date", "hour_feature"), F.lit(_BUCKETS))
    return features.withColumn("is_test", h < F.lit(int(test_share * _BUCKETS)))


# -- models ---------------------------------------------------------------------------

MOST_HARMONICS = 4
# Sine and cosine of each harmonic, for the middle of every clock hour.
_ANGLES = np.outer(np.arange(24) + 0.5, 2 * np.pi * np.arange(1, MOST_HARMONICS + 1)) / 24.0
_WAVES = np.stack([np.sin(_ANGLES), np.cos(_ANGLES)], axis=2).reshape(24, -1)


class Hours(NamedTuple):
    """The hours that a model is fitted on or predicts: built once per run, then only cut into parts."""

    design: np.ndarray  # 1, day of month, then the sine and cosine of each harmonic
    hour: np.ndarray
    date: np.ndarray  # days since 1970

    def cut(self, rows: slice) -> Hours:
        return Hours(self.design[rows], self.hour[rows], self.date[rows])

    def part(self, rows: np.ndarray) -> Hours:
        """The hours at the positions ``rows``."""
        return Hours(self.design.take(rows, axis=0), self.hour.take(rows), self.date.take(rows))


def _hours(hour_feature, day_of_month, date) -> Hours:
    hour = np.floor(hour_feature).astype(np.int8)
    return Hours(np.column_stack([np.ones(len(hour)), day_of_month, _WAVES[hour]]), hour, date)


def _mean(values: np.ndarray):
    """Mean along the last axis, without the checks that make ``np.mean`` slow on short arrays."""
    return np.add.reduce(values, axis=-1) / values.shape[-1]


class Known:
    """What models learn from hours and their prices: sums that all models and settings share, each built once."""

    def __init__(self, x: Hours, y: np.ndarray):
        self.x, self.y, self._recent = x, y, {}

    @cached_property
    def mean(self) -> float:
        return float(_mean(self.y))

    @cached_property
    def products(self) -> tuple[np.ndarray, np.ndarray]:
        return self.x.design.T @ self.x.design, self.x.design.T @ self.y

    @cached_property
    def by_hour(self) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the prices of each clock hour."""
        sum_hours([self])
        return self.__dict__["by_hour"]

    def recent(self, days: int) -> tuple[np.ndarray, float]:
        """Clock hours and mean price of the last ``days`` days."""
        if days not in self._recent:
            rows = self.x.date >= self.x.date.max() - (days - 1)
            self._recent[days] = self.x.hour[rows], _mean(self.y[rows])
        return self._recent[days]


def sum_hours(parts: list[Known]) -> None:
    """Works out ``by_hour`` of many parts at once: hours with equally many prices are summed together, each in its order."""
    hour = np.concatenate([p.x.hour for p in parts]) + 24 * np.repeat(np.arange(len(parts)), [len(p.y) for p in parts])
    n = np.bincount(hour, minlength=24 * len(parts))
    y, start, total = np.concatenate([p.y for p in parts])[np.argsort(hour, kind="stable")], np.cumsum(n) - n, np.zeros(len(n))
    for k in set(n[n > 0].tolist()):
        same = np.flatnonzero(n == k)
        total[same] = np.add.reduce(y[start[same][:, None] + np.arange(k)], axis=1)
    for p, *sums in zip(parts, n.reshape(-1, 24), total.reshape(-1, 24)):
        p.__dict__["by_hour"] = tuple(sums)


# Kept per settings; a plain dictionary, as ``functools.lru_cache`` can't travel to workers by value.
_RIDGE_TERMS: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _ridge_terms(columns: list[int], alphas: list[float], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which columns and products each regression uses, and its penalties as diagonal matrices."""
    key = (*columns, *alphas, width)
    if key in _RIDGE_TERMS:
        return _RIDGE_TERMS[key]
    used = np.arange(width) < np.array(columns)[:, None]
    pen = np.where(used, np.array(alphas)[:, None], 1.0)  # an unused column gets weight 0
    pen[:, 0] = 0.0
    _RIDGE_TERMS[key] = used, used[:, :, None] & used[:, None, :], pen[:, :, None] * np.eye(width)
    return _RIDGE_TERMS[key]


def _ridge(known: Known, columns: list[int], alphas: list[float], x: Hours) -> np.ndarray:
    """Predictions of ridge regressions, each on the first so many ``columns`` of the design; all are solved at once."""
    xx, xy = known.products
    used, both_used, pen = _ridge_terms(columns, alphas, len(xy))
    return np.linalg.solve(np.where(both_used, xx, 0.0) + pen, np.where(used, xy, 0.0)[:, :, None])[:, :, 0] @ x.design.T


class MeanModel:
    name = "mean"
    default: dict = {}
    grid: tuple[dict, ...] = ({},)

    @staticmethod
    def predict(known: Known, settings, x: Hours) -> np.ndarray:
        return np.full((len(settings), len(x.hour)), known.mean)


class LinearModel:
    """Least squares on the day of month, with an optional ridge penalty."""

    name = "linear"
    default = {"alpha": 0.0}
    grid = tuple({"alpha": a} for a in (0.0, 0.1, 1.0, 10.0))

    @staticmethod
    def predict(known: Known, settings, x: Hours) -> np.ndarray:
        return _ridge(known, [2] * len(settings), [s["alpha"] + 1e-9 for s in settings], x)


class HarmonicModel:
    """Ridge regression on daily sine/cosine harmonics of the hour plus a day-of-month trend."""

    name = "harmonic"
    default = {"harmonics": 3, "alpha": 0.1}
    grid = tuple({"harmonics": k, "alpha": a} for k in (2, 3, MOST_HARMONICS) for a in (0.01, 0.1, 1.0))

    @staticmethod
    def predict(known: Known, settings, x: Hours) -> np.ndarray:
        return _ridge(known, [2 + 2 * s["harmonics"] for s in settings], [s["alpha"] for s in settings], x)


class HourProfileModel:
    """Mean price per clock hour, shrunk toward the overall mean and scaled to the recent level.

    ``shrink`` is a pseudo-count pulling thin hours toward the mean;
    ``recent_days`` sets the window whose mean level rescales the profile.
    """

    name = "hour_profile"
    default = {"shrink": 2.0, "recent_days": 0}
    grid = tuple({"shrink": s, "recent_days": r} for s in (0.0, 2.0, 8.0) for r in (0, 3, 7))

    @staticmethod
    def predict(known: Known, settings, x: Hours) -> np.ndarray:
        n, total = known.by_hour
        shrink, days = np.array([s["shrink"] for s in settings])[:, None], np.array([s["recent_days"] for s in settings])
        prof = np.where(n > 0, (total + shrink * known.mean) / np.maximum(n + shrink, 1.0), known.mean)
        scale = np.ones(len(settings))
        for d in set(days[days > 0].tolist()):
            hours, level = known.recent(d)
            base = _mean(prof[days == d][:, hours])
            scale[days == d] = np.where(base > 0, level / np.where(base > 0, base, 1.0), 1.0)
        return np.take(prof, x.hour, axis=1) * scale[:, None]


MODELS = (MeanModel, LinearModel, HarmonicModel, HourProfileModel)


def _errors(model, known: Known, settings, x: Hours, y: np.ndarray) -> np.ndarray:
    """Mean squared error of the model under each of the settings."""
    return _mean((model.predict(known, settings, x) - y) ** 2)


def _rmse(model, known: Known, setting: dict, x: Hours, y: np.ndarray) -> float:
    return float(np.sqrt(_errors(model, known, [setting], x, y)[0])) if len(y) else float("nan")


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("baseline_rmse", T.DoubleType()),
        T.StructField("candidates", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("cv_rmse", T.DoubleType()),
        T.StructField("tuned_test_rmse", T.DoubleType()),
        T.StructField("forecast", T.ArrayType(T.DoubleType())),
    ]
)


def _cross_validate(model, x: Hours, y: np.ndarray) -> np.ndarray:
    """RMSE of each setting in the model's grid over ``CV_FOLDS`` folds."""
    if len(y) < 2:
        return np.full(len(model.grid), np.inf)
    fold = np.arange(len(y)) % CV_FOLDS
    folds = [slice(f, None, CV_FOLDS) for f in range(min(CV_FOLDS, len(y)))]
    known = [Known(x.part(rest), y[rest]) for rest in (np.flatnonzero(fold != f) for f in range(len(folds)))]
    if model is HourProfileModel:
        sum_hours(known)
    errors = [_errors(model, k, model.grid, x.cut(val), y[val]) for k, val in zip(known, folds)]
    return np.sqrt(np.mean(np.stack(errors, axis=1), axis=1))


def _training(x: Hours, y: np.ndarray, test: np.ndarray) -> Known:
    """A run's training rows, or all its rows if it has no others than test rows."""
    train = np.flatnonzero(~test) if not test.all() else np.arange(len(y))
    return Known(x.part(train), y[train])


def _fit_run(day: dt.date, next_day: Hours, test: np.ndarray, known: Known, whole: Known) -> dict:
    """Select, tune and refit the price model of one run, given its training rows and all its rows; forecast its next day."""
    x_train, y_train, x_test, y_test = known.x, known.y, whole.x.part(np.flatnonzero(test)), whole.y[test]

    # Selection: each candidate with its default settings, fitted on train, scored on test.
    scored = (x_test, y_test) if test.any() else (x_train, y_train)
    scores = {m.name: _rmse(m, known, m.default, *scored) for m in MODELS}
    model = min(MODELS, key=lambda m: np.inf if np.isnan(scores[m.name]) else scores[m.name])

    # Tuning on training rows only: k-fold cross-validation over the model's grid.
    cv = _cross_validate(model, x_train, y_train)
    k = int(np.argmin(cv))
    params = model.grid[k]

    # Forecast: refit on every row of the run, predict the 24 hours of the next day.
    return {
        "run_date": day,
        "model": model.name,
        "test_rmse": scores[model.name],
        "baseline_rmse": scores[MeanModel.name] if test.any() else float("nan"),
        "candidates": json.dumps(scores),
        "params": json.dumps(params, sort_keys=True),
        "cv_rmse": float(cv[k]),
        "tuned_test_rmse": _rmse(model, known, params, x_test, y_test),
        "forecast": model.predict(whole, [params], next_day)[0].tolist(),
    }


def _fit_runs(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row for each run of a site's month."""
    site = int(pdf["site_id"].iloc[0])
    run, date, hour, day, y, test = (pdf[c].to_numpy() for c in ("run", "date", "hour_feature", "day_of_month", "label", "is_test"))
    order = np.lexsort((y, hour, date, run))
    x, y, test, run = _hours(hour, day, date).part(order), y[order], test[order].astype(bool), run[order]
    starts = np.flatnonzero(np.diff(run, prepend=run[0] - 1))
    runs = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(run)])]
    whole = [Known(x.cut(r), y[r]) for r in runs]
    known = [_training(k.x, k.y, test[r]) for k, r in zip(whole, runs)]
    sum_hours(known + whole)
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=int(run[r.start])) for r in runs]
    next_days = np.repeat([(d + dt.timedelta(days=1)).day for d in days], 24).astype(float)
    ahead = _hours(np.tile(np.arange(24) + 0.5, len(runs)), next_days, np.repeat(run[starts] + 1, 24))
    ahead = [ahead.cut(slice(24 * i, 24 * i + 24)) for i in range(len(runs))]
    return pd.DataFrame([{"site_id": site, **_fit_run(day, hours, test[r], *k)} for day, hours, r, *k in zip(days, ahead, runs, known, whole)])


def fit_price_models(split: DataFrame) -> DataFrame:
    """One row per run with training data: chosen model, scores, tuned settings and the next-day forecast."""
    rows = split.select(
        "site_id", "month", F.unix_date("run_date").alias("run"),
        F.unix_date("price_date").alias("date"), "hour_feature", "day_of_month", "label", "is_test",
    )
    return rows.groupBy("site_id", "month").applyInPandas(_fit_runs, RESULT_SCHEMA)


def select_price_model(models: DataFrame) -> DataFrame:
    """Per run, the candidate with the lowest test RMSE, next to the mean-price baseline."""
    return models.select(
        *RUN, "model", "test_rmse", "baseline_rmse",
        F.from_json("candidates", "map<string,double>").alias("candidate_rmse"),
    )


def tune_price_model(models: DataFrame) -> DataFrame:
    """Per run, the chosen model's settings found by cross-validation on training rows, and its scores."""
    return models.select(*RUN, "model", "params", "cv_rmse", F.col("tuned_test_rmse").alias("test_rmse"))


def forecast_prices(models: DataFrame) -> DataFrame:
    """24 hourly prices of run_date + 1 per run, also as raw-layout text with 5 decimals."""
    x = models.select(*RUN, F.posexplode("forecast").alias("hour", "price_kwh"))
    ts = F.timestamp_add("HOUR", F.col("hour"), F.date_add("run_date", 1).cast("timestamp_ntz"))
    return x.select(
        *RUN, ts.alias("ts"), "price_kwh",
        F.concat(F.format_string("%.5f", "price_kwh"), F.lit(" €/kWh")).alias("price_text"),
    )


def fill_missing_prices(runs: DataFrame, clean_prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each run's horizon prices: published where the day has any, else the forecast for run_date + 1."""
    days = runs.select(*RUN, F.explode(F.array(F.col("run_date"), F.date_add("run_date", 1))).alias("day"))
    pub = distinct_rows(clean_prices.withColumn("day", F.to_date("ts")), "site_id", "day").select("site_id", "ts", "price_kwh", "day")
    published = days.join(pub, ["site_id", "day"]).select(*RUN, "ts", "price_kwh", F.lit("published").alias("source"))
    have = pub.select("site_id", "day").distinct()
    gaps = days.filter(F.col("day") == F.date_add("run_date", 1)).join(have, ["site_id", "day"], "left_anti")
    fc = forecasts.withColumn("day", F.to_date("ts")).join(gaps, [*RUN, "day"]).select(
        *RUN, "ts", "price_kwh", F.lit("forecast").alias("source")
    )
    return published.unionByName(fc)
