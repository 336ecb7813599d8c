"""Daily revenue forecasting: calendar, lag windows, standardisation, backtest, errors, Holt-Winters.

One model is fitted over all shops; every series-ordered step is a window
partitioned by shop, so work spreads over shops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.sources.tables import read_table

LAG = 56
# Examples on or after this day are held out (the last 102 days of the span).
TEST_FROM = "2017-11-11"
WEEKDAYS = 7
SEASONS = 4


def _revenue(spark, tables_dir) -> DataFrame:
    # Rows sharing shop_id and day are exact copies, so distinct keeps one per key.
    return read_table(spark, tables_dir, "daily_revenue").dropDuplicates()


def revenue_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop on a full calendar from its first to its last day; added days are gaps."""
    r = _revenue(spark, tables_dir)
    span = r.groupBy("shop_id").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    cal = span.select("shop_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    j = cal.join(r.select("shop_id", "day", "revenue", F.lit(True).alias("_seen")), ["shop_id", "day"], "left")
    return j.select("shop_id", "day", "revenue", F.col("_seen").isNull().alias("is_gap"))


def revenue_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's revenue of the month so far next to the same stretch of the month before.

    Days are numbered 100 * month + day of month, so that both stretches are ranges of one
    window: up to 30 numbers back never leaves a month, and 100 back is the month before.
    """
    r = _revenue(spark, tables_dir)
    number = (F.year("day") * 12 + F.month("day")) * 100 + F.dayofmonth("day")
    w = Window.partitionBy("shop_id").orderBy("_number")
    known = F.sum(F.nanvl("revenue", F.lit(None).cast("double")))
    r = r.withColumn("_number", number).select(
        "shop_id", "day", F.add_months("day", -1).alias("previous_day"),
        known.over(w.rangeBetween(-30, 0)).alias("month_to_date"), known.over(w.rangeBetween(-130, -100)).alias("previous_to_date"),
    )
    change = 100 * (F.col("month_to_date") - F.col("previous_to_date")) / F.col("previous_to_date")
    return r.withColumn("change_percent", F.when(F.col("previous_to_date") != 0, change))


def calendar_columns():
    wd = [F.when(F.col("weeknum") == i, 1).otherwise(0).cast("int").alias(f"wd_{i}") for i in range(1, WEEKDAYS + 1)]
    se = [F.when(F.col("season") == i, 1).otherwise(0).cast("int").alias(f"season_{i}") for i in range(1, SEASONS + 1)]
    return wd + se + [F.coalesce(F.col("holiday"), F.lit(0)).cast("int").alias("holiday")]


CALENDAR_NAMES = [f"wd_{i}" for i in range(1, WEEKDAYS + 1)] + [f"season_{i}" for i in range(1, SEASONS + 1)] + ["holiday"]


def revenue_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday one-hot, season one-hot and holiday flag per shop and day."""
    return _revenue(spark, tables_dir).select("shop_id", "day", *calendar_columns())


def revenue_lag_windows(spark: SparkSession, tables_dir: str, lag: int = LAG) -> DataFrame:
    """Examples whose day and the ``lag`` calendar days before it all have positive revenue."""
    usable = _revenue(spark, tables_dir).filter(F.col("revenue") > 0).select("shop_id", "day", F.log("revenue").alias("y"))
    w = Window.partitionBy("shop_id").orderBy("day").rowsBetween(-lag, -1)
    win = usable.withColumn("_w", F.collect_list(F.struct("day", "y")).over(w))
    full = (F.size("_w") == lag) & (F.col("_w")[0]["day"] == F.date_sub("day", lag))
    return win.filter(full).select(
        "shop_id", "day", F.col("y").alias("target"), F.transform("_w", lambda s: s["y"]).alias("lags"),
        F.when(F.col("day") >= F.to_date(F.lit(TEST_FROM)), "test").otherwise("train").alias("split"),
    )


def lag_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each lag position using the shop's training means and deviations."""
    ex = revenue_lag_windows(spark, tables_dir)
    stats = (
        ex.filter(F.col("split") == "train")
        .select("shop_id", F.posexplode("lags").alias("k", "v"))
        .groupBy("shop_id", "k").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
        .groupBy("shop_id").agg(F.array_sort(F.collect_list(F.struct("k", "m", "s"))).alias("_st"))
    )
    j = ex.join(stats, "shop_id", "left")
    z = F.transform("lags", lambda x, i: F.when(F.col("_st").isNotNull() & (F.col("_st")[i]["s"] != 0), (x - F.col("_st")[i]["m"]) / F.col("_st")[i]["s"]))
    return j.select("shop_id", "day", "split", z.alias("z"))


def _examples_with_calendar(spark, tables_dir) -> DataFrame:
    ex = revenue_lag_windows(spark, tables_dir)
    cal = revenue_calendar_features(spark, tables_dir)
    return ex.join(cal, ["shop_id", "day"])


def revenue_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression over all shops on lags and calendar; each holdout day forecast from actual history."""
    data = _examples_with_calendar(spark, tables_dir)
    feats = VectorAssembler(inputCols=["_lagv", *CALENDAR_NAMES], outputCol="features")
    data = feats.transform(data.withColumn("_lagv", array_to_vector("lags")))
    train = data.filter(F.col("split") == "train")
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=1e-3, elasticNetParam=0.0, maxIter=100).fit(train)
    pred = model.transform(data.filter(F.col("split") == "test"))
    actual, predicted = F.exp("target"), F.exp("prediction")
    return pred.select(
        "shop_id", "day", actual.alias("actual"), predicted.alias("predicted"),
        (F.lit(100.0) * F.abs(actual - predicted) / actual).alias("ape"),
    )


def forecast_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per shop: count, mean, largest and smallest absolute percentage error.

    ``forecasts`` holds (shop_id, day, predicted); ``actuals`` (shop_id, day, revenue).
    """
    j = forecasts.dropDuplicates().join(actuals.dropDuplicates().select("shop_id", "day", "revenue"), ["shop_id", "day"], "left")
    ape = F.when(F.col("revenue").isNotNull() & (F.col("revenue") != 0) & F.col("predicted").isNotNull(),
                 F.lit(100.0) * F.abs(F.col("revenue") - F.col("predicted")) / F.col("revenue"))
    return j.withColumn("_ape", ape).groupBy("shop_id").agg(
        F.count("_ape").alias("n"), F.avg("_ape").alias("mean_ape"), F.max("_ape").alias("max_ape"), F.min("_ape").alias("min_ape")
    )


def forecast_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error summary of the backtest's forecasts against the reported revenue."""
    fc = revenue_forecast_backtest(spark, tables_dir).select("shop_id", "day", "predicted")
    return forecast_errors(fc, _revenue(spark, tables_dir))


def _holt_winters(y: np.ndarray, season: int, alpha: float, beta: float, gamma: float, horizon: int):
    """Additive Holt-Winters: fitted one-step values, forecasts and the one-step errors."""
    n = len(y)
    level = y[:season].mean()
    trend = (y[season:2 * season].mean() - y[:season].mean()) / season if n >= 2 * season else 0.0
    seas = list(y[:season] - level)
    fitted = np.empty(n)
    for t in range(n):
        s = seas[t % season] if t >= season else seas[t]
        fitted[t] = level + trend + s
        prev_level = level
        level = alpha * (y[t] - s) + (1 - alpha) * (level + trend)
        trend = beta * (level - prev_level) + (1 - beta) * trend
        new_s = gamma * (y[t] - level) + (1 - gamma) * s
        if t >= season:
            seas[t % season] = new_s
        else:
            seas[t] = new_s
    fc = np.array([level + (h + 1) * trend + seas[(n + h) % season] for h in range(horizon)])
    return fitted, fc


# Smoothing parameters tried per series; the least one-step squared error wins.
HW_GRID = [(a, b, g) for a in (0.1, 0.3, 0.5, 0.8) for b in (0.0, 0.05, 0.2) for g in (0.05, 0.2, 0.5)]


def fit_holt_winters(y: np.ndarray, season: int, horizon: int):
    best = None
    for a, b, g in HW_GRID:
        fitted, fc = _holt_winters(y, season, a, b, g, horizon)
        err = float(np.nanmean((y[season:] - fitted[season:]) ** 2)) if len(y) > season else float("inf")
        if best is None or err < best[0]:
            best = (err, fitted, fc, (a, b, g))
    return best


def holt_winters_series(df: DataFrame, key: list[str], ts: str, value: str, season: int, horizon: int, step) -> DataFrame:
    """Per series (one task each): fitted values and ``horizon`` forecasts of an additive seasonal model.

    ``step`` is a pandas offset between consecutive points.  Gaps must be
    filled before (series shorter than two seasons get no model).
    """
    out_schema = ", ".join(f"{k} {t}" for k, t in df.select(*key).dtypes) + f", {ts} {dict(df.dtypes)[ts]}, kind string, value double, alpha double, beta double, gamma double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[value].astype(float).interpolate(limit_direction="both").to_numpy()
        if len(y) < 2 * season or np.isnan(y).all():
            return pd.DataFrame(columns=[*key, ts, "kind", "value", "alpha", "beta", "gamma"])
        _, fitted, fc, (a, b, g) = fit_holt_winters(y, season, horizon)
        last = pdf[ts].iloc[-1]
        future = [last + step * (h + 1) for h in range(horizon)]
        keys = {k: pdf[k].iloc[0] for k in key}
        rows = pd.DataFrame({ts: list(pdf[ts]) + future, "kind": ["fit"] * len(y) + ["forecast"] * horizon,
                             "value": np.concatenate([fitted, fc])})
        for k, v in keys.items():
            rows[k] = v
        rows["alpha"], rows["beta"], rows["gamma"] = a, b, g
        return rows[[*key, ts, "kind", "value", "alpha", "beta", "gamma"]]

    return df.groupBy(*key).applyInPandas(fit, out_schema)


def holt_winters_forecast(spark: SparkSession, tables_dir: str, horizon: int = 28, season: int = 7) -> DataFrame:
    """Weekly-seasonal Holt-Winters fit and forecast of every shop's daily revenue."""
    filled = revenue_gap_fill(spark, tables_dir).select("shop_id", "day", "revenue")
    return holt_winters_series(filled, ["shop_id"], "day", "revenue", season, horizon, pd.Timedelta(days=1))
