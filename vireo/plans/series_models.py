"""Series models over gridded buckets: moving-average models, downsample-and-merge, Holt-Winters bands.

Recursive smoothers run per series in ``applyInPandas`` (one series per
task, series are bounded by the range); everything else is built-in windows
and aggregations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators.series import SERIES_KEY, fill_previous_and_linear
from vireo.plans.forecast import fit_holt_winters
from vireo.plans.metrics import _grid

# Moving-average model parameters.
EWMA_ALPHA = 0.3
HOLT_ALPHA, HOLT_BETA = 0.3, 0.1
HW_ALPHA, HW_BETA, HW_GAMMA, HW_PERIOD = 0.3, 0.1, 0.3, 12


def _ewma(v: np.ndarray, alpha: float) -> float:
    s = v[0]
    for x in v[1:]:
        s = alpha * x + (1 - alpha) * s
    return s


def _holt(v: np.ndarray, alpha: float, beta: float) -> tuple[float, float]:
    level, trend = v[0], (v[1] - v[0]) if len(v) > 1 else 0.0
    for x in v[1:]:
        prev = level
        level = alpha * x + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
    return level, trend


def _holt_winters_last(v: np.ndarray, period: int) -> float | None:
    if len(v) < 2 * period:
        return None
    level = v[:period].mean()
    trend = (v[period:2 * period].mean() - level) / period
    seas = list(v[:period] - level)
    for t, x in enumerate(v):
        s = seas[t % period]
        prev = level
        level = HW_ALPHA * (x - s) + (1 - HW_ALPHA) * (level + trend)
        trend = HW_BETA * (level - prev) + (1 - HW_BETA) * trend
        seas[t % period] = HW_GAMMA * (x - level) + (1 - HW_GAMMA) * s
    return level + trend + seas[len(v) % period]


def moving_average_models(spark: SparkSession, tables_dir: str, window: int = 5, predict: int = 3) -> DataFrame:
    """At every cpu bucket, the simple, linear, ewma, holt and holt-winters moving averages of the
    previous ``window`` buckets (holt-winters over the series so far), plus ``predict`` future values."""
    g = _grid(spark, tables_dir, ["cpu_usage"]).filter(F.col("avg_value").isNotNull()).select("host", "job", "bucket", F.col("avg_value").alias("value"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket").reset_index(drop=True)
        v = pdf["value"].to_numpy(dtype=float)
        rows = []
        for t in range(len(v) + predict):
            past = v[max(0, min(t, len(v)) - window):min(t, len(v))]
            if t >= len(v):
                # Predictions continue from the last window.
                past = v[-window:]
            if len(past) == 0:
                vals = [None] * 5
            else:
                w = np.arange(1, len(past) + 1, dtype=float)
                level, trend = _holt(past, HOLT_ALPHA, HOLT_BETA)
                steps = t - len(v) + 1 if t >= len(v) else 1
                vals = [past.mean(), float((past * w).sum() / w.sum()), _ewma(past, EWMA_ALPHA),
                        level + (steps if t >= len(v) else 0) * trend, _holt_winters_last(v[:min(t, len(v))], HW_PERIOD)]
            bucket = pdf["bucket"].iloc[t] if t < len(v) else pdf["bucket"].iloc[-1] + pd.Timedelta(minutes=5) * (t - len(v) + 1)
            rows.append([pdf["host"].iloc[0], pdf["job"].iloc[0], bucket, v[t] if t < len(v) else None, t >= len(v), *vals])
        return pd.DataFrame(rows, columns=["host", "job", "bucket", "value", "predicted", "simple", "linear", "ewma", "holt", "holt_winters"])

    schema = "host string, job string, bucket timestamp, value double, predicted boolean, simple double, linear double, ewma double, holt double, holt_winters double"
    return g.groupBy("host", "job").applyInPandas(run, schema)


# Aggregators that interpolate missing series first, and those that do not.
INTERPOLATING = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "dev": F.stddev_pop}
NON_INTERPOLATING = {"zimsum": F.sum, "mimmin": F.min, "mimmax": F.max}


def downsample_merge(spark: SparkSession, tables_dir: str, by: str = "job") -> DataFrame:
    """Downsample each series to five-minute averages, then merge the series of each ``by`` value.

    avg, sum, min, max and dev first fill a series' missing buckets by linear
    interpolation between its own points; zimsum, mimmin and mimmax use only
    the buckets that exist.
    """
    g = _grid(spark, tables_dir)
    filled = fill_previous_and_linear(g, SERIES_KEY, "bucket", "avg_value")
    aggs = [fn("linear_value").alias(name) for name, fn in INTERPOLATING.items()]
    aggs += [fn("avg_value").alias(name) for name, fn in NON_INTERPOLATING.items()]
    merged = filled.groupBy("metric", by, "bucket").agg(*aggs)
    names = list(INTERPOLATING) + list(NON_INTERPOLATING)
    entries = F.array(*[F.struct(F.lit(n).alias("aggregator"), F.col(n).cast("double").alias("value")) for n in names])
    return merged.select("metric", by, "bucket", F.explode(entries).alias("e")).select("metric", by, "bucket", "e.aggregator", "e.value")


def holt_winters_bands(spark: SparkSession, tables_dir: str, delta: float = 3.0, season: int = 12) -> DataFrame:
    """Per cpu series: Holt-Winters one-step forecast, confidence bands of ``delta`` smoothed
    deviations, and the aberration outside the bands."""
    g = _grid(spark, tables_dir, ["cpu_usage"]).select("host", "job", "bucket", F.col("avg_value").alias("value"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket").reset_index(drop=True)
        y = pdf["value"].astype(float).interpolate(limit_direction="both").to_numpy()
        out = pdf[["host", "job", "bucket", "value"]].copy()
        if len(y) < 2 * season or np.isnan(y).all():
            out["forecast"] = out["upper"] = out["lower"] = out["aberration"] = np.nan
            return out
        _, fitted, _, (_, _, gamma) = fit_holt_winters(y, season, 0)
        dev = np.zeros(len(y))
        for t in range(1, len(y)):
            prev = dev[t - season] if t >= season else dev[t - 1]
            dev[t] = gamma * abs(y[t] - fitted[t]) + (1 - gamma) * prev
        upper, lower = fitted + delta * dev, fitted - delta * dev
        v = pdf["value"].to_numpy(dtype=float)
        ab = np.where(v > upper, v - upper, np.where(v < lower, v - lower, 0.0))
        out["forecast"], out["upper"], out["lower"], out["aberration"] = fitted, upper, lower, np.where(np.isnan(v), np.nan, ab)
        return out

    schema = "host string, job string, bucket timestamp, value double, forecast double, upper double, lower double, aberration double"
    return g.groupBy("host", "job").applyInPandas(run, schema)
