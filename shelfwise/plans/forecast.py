"""Daily demand forecasts per region and product, proven on the newest weeks.

A forecast for the days from some origin on uses only what is dated before
it. Each day's demand is predicted from the series' mean over the last four
weeks, its mean over the whole past, and how its weekday usually differs from
the others. How much each counts is learned by least squares from the four
weeks before the origin, over all series together, and leans towards the plain
four-week mean where there is little to learn from.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.planning import SERIES

HORIZON = 28
FEATURES = ["recent_mean", "overall_mean", "weekday_effect"]
# The plain four-week mean, and how strongly the learned weights lean towards it.
PLAIN_MEAN = np.array([1.0, 0.0, 0.0])
PULL = 0.02


def _features(series: DataFrame, origin: dt.date) -> DataFrame:
    """One row per series older than ``origin`` and weekday, from the days before ``origin``."""
    past = series.where(F.col("date") < F.lit(origin))
    recent = F.col("date") >= F.lit(origin - dt.timedelta(days=HORIZON))
    # A series starts with a sale, so a mean from its own start would be too high: all share the first day of any.
    all_days = F.datediff(F.lit(origin), past.agg(F.min("date")).scalar())
    level = past.groupBy(*SERIES).agg(
        (F.coalesce(F.sum(F.when(recent, F.col("units_sold"))), F.lit(0)) / HORIZON).alias("recent_mean"),
        (F.sum("units_sold") / all_days).alias("overall_mean"),
    )
    weekdays = past.groupBy(F.weekday("date").alias("weekday")).agg(F.avg("units_sold").alias("mean"))
    usual = weekdays.agg(F.avg("mean")).scalar()
    # At most seven rows.
    effect = weekdays.select("weekday", F.coalesce(F.try_divide("mean", usual) - 1, F.lit(0.0)).alias("effect"))
    days = level.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return days.join(F.broadcast(effect), "weekday", "left").select(
        *SERIES, "weekday", "recent_mean", "overall_mean",
        (F.col("recent_mean") * F.coalesce("effect", F.lit(0.0))).alias("weekday_effect"),
    )


def _weights(series: DataFrame, origin: dt.date) -> np.ndarray:
    """What each feature counts for, learned from the four weeks before ``origin``."""
    start = origin - dt.timedelta(days=HORIZON)
    within = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(origin))
    actual = series.where(within).groupBy(*SERIES, F.weekday("date").alias("weekday")).agg(F.avg("units_sold").alias("actual"))
    rows = _features(series, start).join(actual, [*SERIES, "weekday"])
    names = FEATURES + ["actual"]
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in names]
    sums = np.array([v or 0.0 for v in rows.agg(*products).first()], dtype=float).reshape(len(FEATURES), len(names))
    gram, target = sums[:, :-1], sums[:, -1]
    pull = PULL * np.trace(gram) / len(FEATURES)
    if pull == 0:
        return PLAIN_MEAN
    return PLAIN_MEAN + np.linalg.solve(gram + pull * np.eye(len(FEATURES)), target - gram @ PLAIN_MEAN)


def forecast_from(series: DataFrame, origin: dt.date) -> DataFrame:
    """Expected units of every series older than ``origin`` for the 28 days from it."""
    weights = _weights(series, origin)
    units: Column = sum((F.lit(float(w)) * F.col(name) for w, name in zip(weights, FEATURES)), F.lit(0.0))
    last = origin + dt.timedelta(days=HORIZON - 1)
    days = series.sparkSession.range(1).select(F.explode(F.sequence(F.lit(origin), F.lit(last))).alias("date"))
    days = days.withColumn("weekday", F.weekday("date"))
    return _features(series, origin).join(F.broadcast(days), "weekday").select(
        *SERIES, "date", F.greatest(units, F.lit(0.0)).alias("forecast_units")
    )


def demand_forecast(dataset: DataFrame) -> DataFrame:
    """Forecasts for the last four weeks of the series ('test') and for the four weeks after them ('future').

    ``dataset`` holds gap-free daily series that all end on the same day.
    Test forecasts use nothing dated on a test day. Series younger than the
    test days are left out.
    """
    # Read by several small jobs, so it is computed once.
    series = dataset.select(*SERIES, "date", "units_sold").checkpoint()
    last = series.agg(F.max("date")).first()[0]
    if last is None:
        return series.select(*SERIES, "date", F.lit("test").alias("split"), F.col("units_sold").cast("double").alias("forecast_units"))
    test_start = last - dt.timedelta(days=HORIZON - 1)
    proven = series.where(F.col("date") < F.lit(test_start)).select(*SERIES).distinct()
    test = forecast_from(series, test_start).withColumn("split", F.lit("test"))
    future = forecast_from(series, last + dt.timedelta(days=1)).join(proven, SERIES, "left_semi").withColumn("split", F.lit("future"))
    return test.unionByName(future).select(*SERIES, "date", "split", "forecast_units")


def forecast_error(forecast: DataFrame, dataset: DataFrame) -> DataFrame:
    """Squared error of the test forecasts beside that of repeating the mean of the four weeks before.

    One row: ``test_days`` (series times days), ``forecast_error`` and ``plain_mean_error``.
    """
    test = forecast.where("split = 'test'")
    first = test.agg(F.min("date")).scalar()
    plain = (
        dataset.where((F.col("date") < first) & (F.col("date") >= F.date_sub(first, HORIZON)))
        .groupBy(*SERIES)
        .agg((F.sum("units_sold") / HORIZON).alias("plain_mean"))
    )
    rows = test.join(dataset.select(*SERIES, "date", "units_sold"), [*SERIES, "date"]).join(plain, SERIES, "left")
    return rows.agg(
        F.count(F.lit(1)).alias("test_days"),
        F.sum(F.pow(F.col("forecast_units") - F.col("units_sold"), 2)).alias("forecast_error"),
        F.sum(F.pow(F.coalesce("plain_mean", F.lit(0.0)) - F.col("units_sold"), 2)).alias("plain_mean_error"),
    )
