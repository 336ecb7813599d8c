"""Jobs over scraped host metrics: cleaning, bucketing, gap filling, windows, reducers, shapes.

All jobs start from ``points``: the cleaned long table (one value per series
and ts).  Filters on the metric are applied to the raw scan so they reach
Parquet.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.sources.workspace import new_table_dir
from vireo.functions.time import epoch_seconds, floor_from, floor_to, round_to_nearest, time_grid, ts_lit
from vireo.operators.relational import global_rank, null_safe_join, top_k_per_group
from vireo.operators.series import (
    SERIES_KEY,
    bucket_average,
    clean_points,
    dotted_name,
    fill_previous_and_linear,
    on_grid,
    reducers,
    series_name,
    snap_interval_ms,
    value_at_rank,
)
from vireo.operators.smoothing import exponential_average
from vireo.sources.tables import read_table

# The range the dashboards and rules look at.
RANGE_START, RANGE_END = "2018-01-20 00:00:00", "2018-01-22 00:00:00"
FIVE_MIN = 300
HOST_KEY = ["host", "job"]


def raw_points(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "metric_points")
    return df.filter(F.col("metric").isin(*metrics)) if metrics else df


def points(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    """Cleaned points (metric, host, job, le, ts, value) of the given metrics."""
    return clean_points(raw_points(spark, tables_dir, metrics))


def metric_series_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean long series table with its series names by day, and return what is stored."""
    series = points(spark, tables_dir).select(series_name().alias("series_name"), *SERIES_KEY, "ts", "value")
    path = out_dir or new_table_dir(spark, "metric_series")
    write_series_table(series, path)
    return spark.read.parquet(path).select(series.columns)


def write_series_table(df: DataFrame, path: str) -> None:
    """Write the cleaned series partitioned by UTC day of ts."""
    df.withColumn("day", F.to_date("ts")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def time_bucket_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute mean and point count of every series."""
    return bucket_average(points(spark, tables_dir), FIVE_MIN)


def _grid(spark, tables_dir, metrics=None) -> DataFrame:
    return on_grid(bucket_average(points(spark, tables_dir, metrics), FIVE_MIN), RANGE_START, RANGE_END, FIVE_MIN)


def fill_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute averages of every series on the full 576-point grid of the range."""
    return _grid(spark, tables_dir)


def fill_previous_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gridded averages filled by carrying forward and by linear interpolation in time."""
    g = _grid(spark, tables_dir)
    out = fill_previous_and_linear(g, SERIES_KEY, "bucket", "avg_value")
    return out.select(*SERIES_KEY, "bucket", "prev_value", "linear_value")


def series_reducers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert reducers of every series over the whole range."""
    return reducers(points(spark, tables_dir), SERIES_KEY)


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel statistics per series."""
    p = points(spark, tables_dir)
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    p = p.withColumn("_prev_v", F.lag("value").over(w)).withColumn("_prev_t", F.lag("ts").over(w))
    nn_ts = F.when(F.col("value").isNotNull(), F.col("ts"))
    agg = p.groupBy(*SERIES_KEY).agg(
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("avg"),
        F.count("value").alias("count"),
        F.min_by("value", nn_ts).alias("first"),
        F.min(F.when(F.col("value") > 0, F.col("value"))).alias("logmin"),
        F.min((F.unix_millis("ts") - F.unix_millis("_prev_t"))).alias("time_step_ms"),
        F.max("ts").alias("last_time"),
        F.max_by(F.coalesce(F.col("value"), F.col("_prev_v")), F.col("ts")).alias("current"),
    )
    return agg.select(
        *SERIES_KEY, "total", "min", "max", "avg", "count", "first",
        (F.col("max") - F.col("min")).alias("range"), "logmin",
        F.col("time_step_ms").cast("bigint").alias("time_step_ms"), "last_time", "current",
        (F.col("current") - F.col("first")).alias("diff"),
    )


def counter_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset-aware total increase of every counter series."""
    p = points(spark, tables_dir, ["requests_total", "request_latency_bucket"])
    nn = p.filter(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    wl = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts"))
    v, v1, v2 = F.col("value"), F.lag("value", 1).over(w), F.lag("value", 2).over(w)
    steps = nn.select(*SERIES_KEY, v.alias("v"), v1.alias("v1"), v2.alias("v2"), (F.row_number().over(wl) == 1).alias("is_last"))
    add = (
        F.when(F.col("v1").isNull(), F.lit(0.0))
        .when(F.col("v") > F.col("v1"), F.when(F.col("v1") < F.col("v2"), F.col("v")).otherwise(F.col("v") - F.col("v1")))
        .when((F.col("v") < F.col("v1")) & F.col("is_last"), F.col("v"))
        .otherwise(F.lit(0.0))
    )
    inc = steps.groupBy(*SERIES_KEY).agg(F.sum(add).alias("increase"))
    series = p.select(*SERIES_KEY).distinct()
    return null_safe_join(series, inc, SERIES_KEY, "left")


def value_histogram(spark: SparkSession, tables_dir: str, size: float = 5.0) -> DataFrame:
    """Histogram of all cpu values in fixed-width buckets, empty buckets included."""
    vals = points(spark, tables_dir, ["cpu_usage"]).filter(F.col("value").isNotNull())
    b = (F.floor(F.col("value") / size) * size).cast("double")
    counts = vals.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    grid = span.select(F.explode(F.sequence(F.lit(0), ((F.col("hi") - F.col("lo")) / size).cast("int"))).alias("i"), "lo")
    grid = grid.select((F.col("lo") + F.col("i") * size).cast("double").alias("bucket"))
    return grid.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))


def value_heatmap(spark: SparkSession, tables_dir: str, x_seconds: int = FIVE_MIN, y_size: float = 10.0) -> DataFrame:
    """Time-by-value cell counts of cpu usage, with the least and greatest cell count."""
    vals = points(spark, tables_dir, ["cpu_usage"]).filter(F.col("value").isNotNull())
    y = (F.floor(F.col("value") / y_size) * y_size).cast("double")
    cells = vals.groupBy(floor_to("ts", x_seconds).alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("count"))
    bounds = cells.agg(F.min("count").alias("min_count"), F.max("count").alias("max_count")).withColumn("_one", F.lit(1))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    return cells.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one").select(
        "x", "y", (F.col("y") + y_size).alias("y_top"), "count", "min_count", "max_count"
    )


def log_value_heatmap(spark: SparkSession, tables_dir: str, log_base: float = 2.0, split: int = 1) -> DataFrame:
    """Hourly memory heatmap on a logarithmic value scale; zero has its own bucket."""
    vals = points(spark, tables_dir, ["mem_usage"]).filter(F.col("value").isNotNull() & (F.col("value") >= 0))
    v = F.col("value")
    e = F.floor(F.log(log_base, v) * split) / split
    lower = F.pow(F.lit(log_base), e)
    # Correct the exponent where the floating log lands just beside a power.
    step = F.pow(F.lit(log_base), F.lit(1.0 / split))
    lower = F.when(lower * step <= v, lower * step).when(lower > v, lower / step).otherwise(lower)
    y = F.when(v == 0, F.lit(0.0)).otherwise(lower)
    return vals.groupBy(floor_to("ts", 3600).alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("count"))


def stacked_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of cpu series at each bucket in name order, and each series' percent."""
    g = _grid(spark, tables_dir, ["cpu_usage"]).withColumn("name", dotted_name()).withColumn("value", F.coalesce("avg_value", F.lit(0.0)))
    w_run = Window.partitionBy("bucket").orderBy("name").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("bucket")
    total = F.sum("value").over(w_all)
    return g.select(
        "name", "bucket", "value", F.sum("value").over(w_run).alias("stacked"),
        F.when(total != 0, F.lit(100.0) * F.col("value") / total).alias("percent"),
    )


def trim_series_edges(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Drop the n earliest and n latest points of cpu series longer than 2n points."""
    p = points(spark, tables_dir, ["cpu_usage"])
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    wd = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("ts"))
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    p = p.withColumn("_a", F.row_number().over(w)).withColumn("_d", F.row_number().over(wd)).withColumn("_n", cnt)
    keep = (F.col("_n") <= 2 * n) | ((F.col("_a") > n) & (F.col("_d") > n))
    return p.filter(keep).select("host", "job", "ts", "value")


def bucket_aggregates_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mode, spread, distinct count, p90, deviation, first and last of active-task series."""
    p = points(spark, tables_dir, ["active_tasks"]).filter(F.col("value").isNotNull())
    return p.groupBy("host", "job", floor_to("ts", 3600).alias("bucket")).agg(
        F.expr("mode(value, true)").alias("mode"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.count_distinct("value").alias("n_distinct"),
        value_at_rank(0.9).alias("p90"),
        F.stddev_samp("value").alias("stddev"),
        F.min_by("value", "ts").alias("first"),
        F.max_by("value", "ts").alias("last"),
    )


def period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly stats of each cpu series on the 48-hour grid; empty hours give nulls and count 0."""
    p = points(spark, tables_dir, ["cpu_usage"])
    stats = p.filter(F.col("value").isNotNull()).groupBy("host", "job", floor_to("ts", 3600).alias("hour")).agg(
        F.avg("value").alias("avg"), F.max("value").alias("max"), F.min("value").alias("min"),
        F.sum("value").alias("sum"), F.count(F.lit(1)).alias("sample_count"), value_at_rank(0.99).alias("p99"),
    )
    series = p.select("host", "job").distinct()
    grid = series.select("host", "job", F.explode(time_grid(RANGE_START, RANGE_END, 3600)).alias("hour"))
    return grid.join(stats, ["host", "job", "hour"], "left").select(
        "host", "job", "hour", "avg", "max", "min", "sum",
        F.coalesce("sample_count", F.lit(0)).cast("bigint").alias("sample_count"), "p99",
    )


def _counter_points(spark, tables_dir):
    return points(spark, tables_dir, ["requests_total"]).filter(F.col("value").isNotNull())


def counter_wrap_rate(spark: SparkSession, tables_dir: str, counter_max: float = 1e12, reset_value: float = 1e6) -> DataFrame:
    """Per-second counter rate with wrap-around at counter_max; implausible rates become 0."""
    p = _counter_points(spark, tables_dir)
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    prev, prev_t = F.lag("value").over(w), F.lag("ts").over(w)
    p = p.withColumn("_prev", prev).withColumn("_dt", epoch_seconds("ts") - epoch_seconds(prev_t)).filter(F.col("_prev").isNotNull())
    rate = F.when(F.col("value") >= F.col("_prev"), (F.col("value") - F.col("_prev")) / F.col("_dt")).otherwise(
        (F.lit(counter_max) - F.col("_prev") + F.col("value")) / F.col("_dt")
    )
    return p.select("host", "job", "ts", F.when(rate > reset_value, F.lit(0.0)).otherwise(rate).alias("rate"))


def non_negative_derivative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change and per-second change between consecutive counter points, null on a fall."""
    p = _counter_points(spark, tables_dir)
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    p = p.withColumn("_prev", F.lag("value").over(w)).withColumn("_prev_t", F.lag("ts").over(w)).filter(F.col("_prev").isNotNull())
    delta = F.col("value") - F.col("_prev")
    dt = epoch_seconds("ts") - epoch_seconds("_prev_t")
    return p.select(
        "host", "job", "ts",
        F.when(delta >= 0, delta).alias("delta"),
        F.when(delta >= 0, delta / dt).alias("per_second"),
        (delta != 0).alias("changed"),
    )


def counter_rate(spark: SparkSession, tables_dir: str, lookback_seconds: int = 300) -> DataFrame:
    """Increase and rate over the trailing window (t - lookback, t]; falls count as resets."""
    p = _counter_points(spark, tables_dir)
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    prev = F.lag("value").over(w)
    step = F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    p = p.withColumn("_step", step).withColumn("_us", F.unix_micros("ts"))
    frame = Window.partitionBy(*SERIES_KEY).orderBy("_us").rangeBetween(-(lookback_seconds * 1_000_000 - 1), 0)
    # The earliest point of a window pairs with a point outside it, so its step is removed.
    inc = F.coalesce(F.sum("_step").over(frame), F.lit(0.0)) - F.coalesce(F.first("_step").over(frame), F.lit(0.0))
    return p.select(
        "host", "job", "ts", inc.alias("increase"), (inc / lookback_seconds).alias("rate"),
        F.count(F.lit(1)).over(frame).alias("n_points"),
    )


def over_time_aggregates(spark: SparkSession, tables_dir: str, lookback_seconds: int = 300) -> DataFrame:
    """Trailing-window aggregates of cpu usage at every point."""
    p = points(spark, tables_dir, ["cpu_usage"]).withColumn("_us", F.unix_micros("ts"))
    frame = Window.partitionBy(*SERIES_KEY).orderBy("_us").rangeBetween(-(lookback_seconds * 1_000_000 - 1), 0)
    return p.select(
        "host", "job", "ts",
        F.avg("value").over(frame).alias("avg"), F.min("value").over(frame).alias("min"),
        F.max("value").over(frame).alias("max"), F.sum("value").over(frame).alias("sum"),
        F.count("value").over(frame).alias("count"), F.stddev_pop("value").over(frame).alias("stddev"),
    )


def moving_window_stats(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Moving stats over each point and the n-1 points before it, plus the running total."""
    p = points(spark, tables_dir, ["active_tasks"])
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    frame = w.rowsBetween(-(n - 1), 0)
    vals = F.array_sort(F.collect_list("value").over(frame))
    k = F.size("_vals")
    odd_mid = F.element_at("_vals", ((k + 1) / 2).cast("int"))
    even_mid = (F.element_at("_vals", (k / 2).cast("int")) + F.element_at("_vals", (k / 2 + 1).cast("int"))) / 2
    median = F.when(k == 0, F.lit(None)).when(k % 2 == 1, odd_mid).otherwise(even_mid)
    return p.withColumn("_vals", vals).select(
        "host", "job", "ts",
        F.avg("value").over(frame).alias("moving_avg"),
        median.cast("double").alias("moving_median"),
        F.min("value").over(frame).alias("moving_min"),
        F.max("value").over(frame).alias("moving_max"),
        F.sum("value").over(frame).alias("moving_sum"),
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_sum"),
    )


def exponential_moving_average(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Exponential moving average of each cpu series (alpha = 2 / (n + 1))."""
    p = points(spark, tables_dir, ["cpu_usage"]).filter(F.col("value").isNotNull())
    return exponential_average(p, HOST_KEY, 2.0 / (n + 1))


def threshold_bands(spark: SparkSession, tables_dir: str, thresholds=(50.0, 80.0)) -> DataFrame:
    """Band of each cpu series' current value and its text label."""
    st = series_stats_for(points(spark, tables_dir, ["cpu_usage"]))
    cur = F.col("current")
    band = F.lit(0)
    for i, t in enumerate(thresholds, start=1):
        band = F.when(cur >= t, F.lit(i)).otherwise(band)
    finite = cur.isNotNull() & ~F.isnan(cur) & (F.abs(cur) != float("inf"))
    # Value ranges mapped to labels; the first matching inclusive range wins.
    label = (
        F.when(cur.isNull(), F.lit("no data"))
        .when((cur >= 0) & (cur <= 50), F.lit("low"))
        .when((cur >= 50) & (cur <= 80), F.lit("medium"))
        .when((cur >= 80) & (cur <= 100), F.lit("high"))
    )
    return st.select("host", "job", "current", F.when(finite, band).cast("int").alias("band"), label.alias("label"))


def series_stats_for(p: DataFrame) -> DataFrame:
    """Current value (newest point, or the one before when it is null) per series."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    p = p.withColumn("_prev_v", F.lag("value").over(w))
    return p.groupBy(*SERIES_KEY).agg(F.max_by(F.coalesce(F.col("value"), F.col("_prev_v")), F.col("ts")).alias("current"))


def series_alias_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases of each cpu series and its ranks by maximum and by total."""
    p = points(spark, tables_dir, ["cpu_usage"]).withColumn("name", dotted_name())
    s = p.groupBy("name").agg(F.max("value").alias("max"), F.sum("value").alias("total"))
    s = s.select(
        "name",
        F.split("name", r"\.").getItem(1).alias("alias_node"),
        F.regexp_replace("name", "worker-([0-9]+)-([0-9]+)", "w$1.$2").alias("alias_sub"),
        "max", "total",
    )
    s = global_rank(s, [(F.col("max").isNull(), False), (F.col("max"), True), (F.col("name"), False)], "rank_by_max")
    s = global_rank(s, [(F.col("total").isNull(), False), (F.col("total"), True), (F.col("name"), False)], "rank_by_total")
    return s.select("name", "alias_node", "alias_sub", "max", "total", F.col("rank_by_max").cast("int"), F.col("rank_by_total").cast("int"))


def host_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host cpu mean and memory maximum merged on (host, job)."""
    p = points(spark, tables_dir, ["cpu_usage", "mem_usage"])
    cpu = p.filter(F.col("metric") == "cpu_usage").groupBy(*HOST_KEY).agg(F.avg("value").alias("cpu_avg"))
    mem = p.filter(F.col("metric") == "mem_usage").groupBy(*HOST_KEY).agg(F.max("value").alias("mem_max"))
    return null_safe_join(cpu, mem, HOST_KEY, "full")


def percentile_outlier_removal(spark: SparkSession, tables_dir: str, n: float = 95) -> DataFrame:
    """Null out cpu points above their own series' n-th percentile."""
    p = points(spark, tables_dir, ["cpu_usage"])
    th = p.groupBy(*SERIES_KEY).agg(value_at_rank(n / 100.0).alias("threshold"))
    j = null_safe_join(p, th, SERIES_KEY)
    return j.select("host", "job", "ts", F.when(F.col("value") <= F.col("threshold"), F.col("value")).alias("value"), "threshold")


# Jobs shown as columns of the wide table, with their column names.
WIDE_JOBS = [("spark-executor", "spark_executor"), ("model-server", "model_server"), ("gateway", "gateway")]


def jobs_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per five-minute bucket and one column of mean cpu usage per job."""
    p = points(spark, tables_dir, ["cpu_usage"]).withColumn("bucket", floor_to("ts", FIVE_MIN))
    wide = p.groupBy("bucket").pivot("job", [j for j, _ in WIDE_JOBS]).agg(F.avg("value"))
    return wide.select("bucket", *[F.col(f"`{j}`").alias(c) for j, c in WIDE_JOBS])


def values_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each memory series and hourly probe, the last non-null value at or before the probe."""
    p = points(spark, tables_dir, ["mem_usage"])
    probes = p.select("host", "job").distinct().select(
        "host", "job", F.explode(time_grid("2018-01-20 01:00:00", RANGE_END, 3600, include_end=True)).alias("ts"),
        F.lit(None).cast("double").alias("value"), F.lit(1).alias("_probe"),
    )
    pts = p.filter(F.col("value").isNotNull()).select("host", "job", "ts", "value", F.lit(0).alias("_probe"))
    both = pts.unionByName(probes)
    w = Window.partitionBy("host", "job").orderBy("ts", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("_v", F.last("value", ignorenulls=True).over(w))
        .withColumn("_vt", F.last(F.when(F.col("_probe") == 0, F.col("ts")), ignorenulls=True).over(w))
        .filter(F.col("_probe") == 1)
        .select("host", "job", F.col("ts").alias("probe"), F.col("_v").alias("value"), F.col("_vt").alias("value_ts"))
    )


def linear_trend_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each memory series over the last hour and its value an hour ahead."""
    p = points(spark, tables_dir, ["mem_usage"]).filter(
        F.col("value").isNotNull() & (F.col("ts") >= ts_lit("2018-01-21 23:00:00")) & (F.col("ts") < ts_lit(RANGE_END))
    )
    x = epoch_seconds("ts") - epoch_seconds(ts_lit(RANGE_END))
    agg = p.withColumn("_x", x).groupBy("host", "job").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("value", "_x").alias("slope"),
        F.regr_intercept("value", "_x").alias("intercept"),
        F.count_distinct("ts").alias("_nts"),
    )
    return agg.filter((F.col("n_points") >= 2) & (F.col("_nts") >= 2)).select(
        "host", "job", "n_points", "slope", (F.col("intercept") + F.col("slope") * 3600.0).alias("predicted")
    )


def series_integral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area (value-seconds) under each active-task series."""
    p = points(spark, tables_dir, ["active_tasks"]).filter(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    trap = (F.col("value") + F.lag("value").over(w)) / 2 * (epoch_seconds("ts") - epoch_seconds(F.lag("ts").over(w)))
    return p.withColumn("_a", trap).groupBy("host", "job").agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("area"))


def retention_tiers(spark: SparkSession, tables_dir: str, coverage: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Minute tier and hour tier of every series; an hour is null when under ``coverage`` of its minutes are known."""
    p = points(spark, tables_dir)
    minute = p.groupBy(*SERIES_KEY, floor_to("ts", 60).alias("minute")).agg(F.avg("value").alias("value"))
    hour = minute.groupBy(*SERIES_KEY, floor_to("minute", 3600).alias("hour")).agg(
        F.count("value").cast("int").alias("known_minutes"), F.avg("value").alias("_mean")
    )
    hour = hour.select(
        *SERIES_KEY, "hour", "known_minutes",
        F.when(F.col("known_minutes") / 60.0 >= coverage, F.col("_mean")).alias("value"),
    )
    return minute, hour


def retention_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-minute and one-hour tiers as tables and return the hour tier."""
    path = out_dir or new_table_dir(spark, "retention")
    write_retention_tiers(spark, tables_dir, path)
    return spark.read.parquet(f"{path}/hour")


def write_retention_tiers(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each rollup tier as its own table."""
    minute, hour = retention_tiers(spark, tables_dir)
    minute.write.mode("overwrite").parquet(f"{out_dir}/minute")
    hour.write.mode("overwrite").parquet(f"{out_dir}/hour")


def drop_empty_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series holding at least one non-null, non-zero value, with their point counts."""
    p = points(spark, tables_dir)
    agg = p.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_points"), F.count("value").alias("n_non_null"),
        F.count(F.when(F.col("value") == 0, 1)).alias("n_zero"),
        F.count(F.when(F.col("value") != 0, 1)).alias("_n_real"),
    )
    return agg.filter(F.col("_n_real") > 0).drop("_n_real")


def series_point_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-wise transforms of cpu usage."""
    p = points(spark, tables_dir, ["cpu_usage"])
    v = F.col("value")
    lo = F.min("value").over(Window.partitionBy(*SERIES_KEY))
    return p.select(
        "host", "job", "ts",
        (v * 0.01).alias("scaled"), (v - 50).alias("offset"),
        F.when(v > 0, F.log10(v)).alias("log10"), F.when(v >= 0, F.sqrt(v)).alias("sqrt"),
        F.when(v != 0, F.lit(1.0) / v).alias("inverted"), F.coalesce(v, F.lit(0.0)).alias("null_as_zero"),
        F.when(v <= 90, v).alias("above_removed"), (v - lo).alias("offset_to_zero"),
    )


def series_time_shift(spark: SparkSession, tables_dir: str, shift_seconds: int = 3600) -> DataFrame:
    """Each gridded cpu bucket next to the same series one shift earlier."""
    g = _grid(spark, tables_dir, ["cpu_usage"])
    w = Window.partitionBy(*SERIES_KEY).orderBy("bucket")
    shifted = F.lag("avg_value", shift_seconds // FIVE_MIN).over(w)
    return g.select("host", "job", "bucket", F.col("avg_value").alias("value"), shifted.alias("shifted")).withColumn(
        "change", F.col("value") - F.col("shifted")
    )


def series_filter_by_tags_and_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cpu series picked by tag conditions, with average-above and maximum-below flags."""
    p = points(spark, tables_dir, ["cpu_usage"]).filter(F.col("host").rlike(r"^worker-[0-9]+-0[0-4]$") & (F.col("job") != "gateway"))
    s = p.groupBy("host", "job").agg(F.avg("value").alias("avg"), F.max("value").alias("max")).filter(F.col("avg").isNotNull())
    return s.select("host", "job", "avg", "max", (F.col("avg") > 40).alias("average_above"), (F.col("max") <= 95).alias("maximum_below"))


TIME_GROUP_SQL = """
SELECT host, job, timestamp_millis(CAST(floor(unix_millis(ts) / :step_ms + 0.5) AS BIGINT) * :step_ms) AS bucket,
       avg(value) AS avg_value
FROM {points}
WHERE ts >= :time_from AND ts <= :time_to
GROUP BY host, job, timestamp_millis(CAST(floor(unix_millis(ts) / :step_ms + 0.5) AS BIGINT) * :step_ms)
"""


def sql_time_group_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameterised range query with buckets rounded to the nearest boundary."""
    from vireo.sources.sql import run_sql

    p = points(spark, tables_dir, ["cpu_usage"])
    return run_sql(
        spark, TIME_GROUP_SQL,
        {"time_from": "2018-01-20 06:00:00", "time_to": "2018-01-20 12:00:00", "step_ms": FIVE_MIN * 1000},
        points=p,
    )


def distinct_tag_values(spark: SparkSession, tables_dir: str, regex: str = r"^worker-[0-9]+-([0-9]+)$") -> DataFrame:
    """Template values: distinct host numbers extracted by a regex, sorted numerically."""
    hosts = raw_points(spark, tables_dir).select("host").distinct().filter(F.col("host").rlike(regex))
    vals = hosts.select(F.regexp_extract("host", regex, 1).alias("value")).distinct()
    digits = F.regexp_extract("value", r"([0-9]+)", 1)
    vals = vals.withColumn("sort_number", F.when(digits != "", F.expr("try_cast(regexp_extract(value, '([0-9]+)', 1) AS BIGINT)")).otherwise(F.lit(-1)).cast("bigint"))
    return global_rank(vals, [(F.col("sort_number"), False), (F.col("value"), False)], "position").select("value", "sort_number", F.col("position").cast("int"))


def bounded_gap_fill(spark: SparkSession, tables_dir: str, limit: int = 3) -> DataFrame:
    """Fill runs of at most ``limit`` missing cpu buckets by last value or linearly."""
    g = _grid(spark, tables_dir, ["cpu_usage"])
    g = fill_previous_and_linear(g, SERIES_KEY, "bucket", "avg_value")
    w = Window.partitionBy(*SERIES_KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_run", F.count("avg_value").over(w))
    run_len = F.count(F.when(F.col("avg_value").isNull(), 1)).over(Window.partitionBy(*SERIES_KEY, "_run"))
    short = F.col("avg_value").isNull() & (run_len <= limit)
    return g.select(
        "host", "job", "bucket",
        F.when(F.col("avg_value").isNotNull(), F.col("avg_value")).when(short, F.col("prev_value")).alias("keep_last"),
        F.when(F.col("avg_value").isNotNull(), F.col("avg_value")).when(short, F.col("linear_value")).alias("interpolated"),
    )


def series_summarize(spark: SparkSession, tables_dir: str, origin: str = "2018-01-20 00:30:00") -> DataFrame:
    """Hourly sums and maxima of request counters, aligned to the epoch and to the range start."""
    p = _counter_points(spark, tables_dir)
    epoch = p.groupBy(F.lit("epoch").alias("align"), "host", "job", floor_to("ts", 3600).alias("bucket"))
    frm = p.filter(F.col("ts") >= ts_lit(origin)).groupBy(F.lit("from").alias("align"), "host", "job", floor_from("ts", 3600, origin).alias("bucket"))
    aggs = [F.sum("value").alias("sum"), F.max("value").alias("max"), F.count(F.lit(1)).alias("n")]
    return epoch.agg(*aggs).unionByName(frm.agg(*aggs))


def series_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An annotation event for every active-task point whose value is exactly 1."""
    p = points(spark, tables_dir, ["active_tasks"]).filter(F.col("value") == 1)
    return p.select(dotted_name().alias("title"), "ts", F.array("host", "job").alias("tags"))


def weighted_average_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and bucket, cpu usage of its hosts weighted by their active tasks."""
    b = bucket_average(points(spark, tables_dir, ["cpu_usage", "active_tasks"]), FIVE_MIN)
    cpu = b.filter(F.col("metric") == "cpu_usage").select("host", "job", "bucket", F.col("avg_value").alias("cpu"))
    tasks = b.filter(F.col("metric") == "active_tasks").select("host", "job", "bucket", F.col("avg_value").alias("tasks"))
    pair = cpu.join(tasks, ["host", "job", "bucket"], "full")
    both = F.col("cpu").isNotNull() & F.col("tasks").isNotNull()
    agg = pair.groupBy("job", "bucket").agg(
        F.sum(F.when(both, F.col("cpu") * F.col("tasks"))).alias("_num"),
        F.sum(F.when(both, F.col("tasks"))).alias("_den"),
        F.count(F.when(both, 1)).alias("n_hosts"),
    )
    return agg.select("job", "bucket", F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("weighted"), "n_hosts")


def _le_number(le="le"):
    return F.when(F.col(le) == "+Inf", F.lit(float("inf"))).otherwise(F.expr(f"try_cast({le} AS DOUBLE)"))


def latency_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency buckets to per-bucket counts at each time.

    Bounds are ranked numerically, '+Inf' last; a row whose bound is missing
    is not a bucket: it sorts after the real bounds and has no count.
    """
    p = points(spark, tables_dir, ["request_latency_bucket"]).withColumn("_b", _le_number())
    bounds = p.filter(F.col("_b").isNotNull()).select("host", "job", "le", "_b").distinct()
    bounds = bounds.withColumn("_g", F.dense_rank().over(Window.partitionBy("host", "job").orderBy("_b")))
    p = p.join(bounds.select("host", "job", "le", "_g"), ["host", "job", "le"], "left")
    w = Window.partitionBy("host", "job", "ts").orderBy(F.asc_nulls_last("_b"))
    p = p.withColumn("bound_rank", F.row_number().over(w).cast("int")).withColumn("_pg", F.lag("_g").over(w)).withColumn("_pv", F.lag("value").over(w))
    count = F.when(F.col("_g") == 1, F.col("value")).when(F.col("_g").isNotNull() & (F.col("_pg") == F.col("_g") - 1), F.col("value") - F.col("_pv"))
    return p.select("host", "job", "ts", "le", "bound_rank", count.alias("count"))


def latency_quantile(spark: SparkSession, tables_dir: str, q: float = 0.95, n_bounds: int = 6) -> DataFrame:
    """Quantile estimate per host and time from cumulative bucket counters."""
    p = points(spark, tables_dir, ["request_latency_bucket"]).withColumn("_b", _le_number()).filter(F.col("_b").isNotNull())
    g = p.groupBy("host", "job", "ts").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_b").alias("b"), F.col("value").alias("c")))).alias("arr"),
        F.count("value").alias("_nn"), F.count(F.lit(1)).alias("_n"),
    ).filter((F.col("_nn") == n_bounds) & (F.col("_n") == n_bounds))
    q_expr = f"""
      CASE WHEN element_at(arr, -1).c = 0 THEN NULL ELSE
      aggregate(
        sequence(1, size(arr)), named_struct('done', false, 'res', CAST(NULL AS DOUBLE)),
        (acc, i) -> CASE WHEN acc.done THEN acc
          WHEN element_at(arr, i).c >= {q} * element_at(arr, -1).c THEN named_struct('done', true, 'res',
            CASE WHEN element_at(arr, i).b = double('Infinity') THEN element_at(arr, -2).b
                 WHEN element_at(arr, i).c = (CASE WHEN i = 1 THEN 0D ELSE element_at(arr, i - 1).c END) THEN element_at(arr, i).b
                 ELSE (CASE WHEN i = 1 THEN 0D ELSE element_at(arr, i - 1).b END)
                      + (element_at(arr, i).b - (CASE WHEN i = 1 THEN 0D ELSE element_at(arr, i - 1).b END))
                      * ({q} * element_at(arr, -1).c - (CASE WHEN i = 1 THEN 0D ELSE element_at(arr, i - 1).c END))
                      / (element_at(arr, i).c - (CASE WHEN i = 1 THEN 0D ELSE element_at(arr, i - 1).c END)) END)
          ELSE acc END,
        acc -> acc.res)
      END"""
    return g.select("host", "job", "ts", F.expr(q_expr).alias("quantile"))


def cross_series_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cpu series combined at each grid bucket."""
    g = _grid(spark, tables_dir, ["cpu_usage"])
    return g.groupBy("bucket").agg(
        F.sum("avg_value").alias("sum"), F.avg("avg_value").alias("avg"), F.min("avg_value").alias("min"),
        F.max("avg_value").alias("max"), F.stddev_pop("avg_value").alias("stddev"),
        F.count("avg_value").alias("n_series"), value_at_rank(0.5, "avg_value").alias("p50"),
    )


def group_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cpu series summed by the first node of their dotted name at each grid bucket."""
    g = _grid(spark, tables_dir, ["cpu_usage"]).withColumn("node", F.split(dotted_name(), r"\.").getItem(0))
    return g.groupBy("node", "bucket").agg(F.sum("avg_value").alias("value"), F.count("avg_value").alias("n_series"))


def top_series_by_average(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n cpu series with the highest average and the n with the highest variance."""
    p = points(spark, tables_dir, ["cpu_usage"]).withColumn("name", dotted_name())
    s = p.groupBy("name").agg(F.avg("value").alias("avg"), F.var_pop("value").alias("var")).filter(F.col("avg").isNotNull())
    both = s.select(F.lit("highest_average").alias("kind"), "name", F.col("avg").alias("score")).unionByName(
        s.select(F.lit("most_deviant").alias("kind"), "name", F.col("var").alias("score"))
    )
    return top_k_per_group(both, ["kind"], [F.desc("score"), F.asc("name")], n).select("kind", F.col("rank").cast("int"), "name", "score")


def auto_downsample(spark: SparkSession, tables_dir: str, max_points: int = 1500) -> DataFrame:
    """Every series downsampled to about ``max_points`` buckets over the range, step snapped to the ladder."""
    range_ms = 2 * 86400 * 1000
    step_ms = snap_interval_ms(range_ms / max_points)
    p = points(spark, tables_dir).filter((F.col("ts") >= ts_lit(RANGE_START)) & (F.col("ts") < ts_lit(RANGE_END)))
    step_s = step_ms // 1000 if step_ms % 1000 == 0 else None
    bucket = floor_to("ts", step_s) if step_s else F.timestamp_millis(F.floor(F.unix_millis("ts") / step_ms).cast("bigint") * step_ms)
    return p.groupBy(*SERIES_KEY, bucket.alias("bucket")).agg(F.avg("value").alias("avg_value")).withColumn("interval_ms", F.lit(step_ms).cast("bigint"))


def metric_absence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, minute) pairs of the range in which a host sent no cpu point."""
    raw = raw_points(spark, tables_dir, ["cpu_usage"])
    present = raw.select("host", floor_to("ts", 60).alias("minute")).distinct()
    grid = raw.select("host").distinct().select("host", F.explode(time_grid(RANGE_START, RANGE_END, 60)).alias("minute"))
    return grid.join(present, ["host", "minute"], "left_anti")



def sum_series_with_wildcards(spark: SparkSession, tables_dir: str, node: int = 1) -> DataFrame:
    """Series whose dotted names agree without one node (by default the host), combined at each bucket."""
    b = bucket_average(points(spark, tables_dir), FIVE_MIN).filter(F.col("avg_value").isNotNull())
    name = F.array_join(F.filter(F.split(dotted_name(), r"\."), lambda _, i: i != node), ".")
    return b.groupBy(name.alias("name"), "le", "bucket").agg(
        F.sum("avg_value").alias("sum"), F.avg("avg_value").alias("avg"), F.count(F.lit(1)).alias("n_series")
    )


def range_change_functions(spark: SparkSession, tables_dir: str, lookback_seconds: int = 300) -> DataFrame:
    """Change, last step, instant rate, changes and resets over the trailing window (t - lookback, t]."""
    p = points(spark, tables_dir, ["requests_total", "active_tasks"]).filter(F.col("value").isNotNull())
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    v, prev = F.col("value"), F.col("_prev")
    p = p.withColumn("_us", F.unix_micros("ts")).withColumn("_prev", F.lag("value").over(w)).withColumn("_dt", (F.col("_us") - F.lag("_us").over(w)) / 1e6)
    p = p.withColumn("_changed", F.coalesce((v != prev).cast("int"), F.lit(0))).withColumn("_reset", F.coalesce((v < prev).cast("int"), F.lit(0)))
    frame = Window.partitionBy(*SERIES_KEY).orderBy("_us").rangeBetween(-(lookback_seconds * 1_000_000 - 1), 0)

    def pairs(flag):
        # The earliest point's own pair reaches outside the window.
        return (F.sum(flag).over(frame) - F.first(flag).over(frame)).cast("bigint")

    several = F.count(F.lit(1)).over(frame) > 1
    step = v - prev
    return p.select(
        "metric", "host", "job", "ts",
        F.when(several, v - F.first("value").over(frame)).alias("delta"),
        F.when(several, step).alias("idelta"),
        F.when(several, F.when(v < prev, v).otherwise(step) / F.col("_dt")).alias("irate"),
        pairs("_changed").alias("changes"), pairs("_reset").alias("resets"),
    )


def tag_condition(tag: str, operator: str, value) -> Column:
    """One comparison of a series tag; never null.

    ``=``, ``!=``: whole text; ``=~``, ``!~``: regular expression anywhere; ``<``, ``>``:
    as numbers, false for other text; ``in``, ``not in``, ``iin``: value lists;
    ``iwildcard``: whole text with ``*`` for any run.  A leading i ignores case.
    """
    c = F.col(tag)
    if operator in ("<", ">"):
        plain = c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
        number = F.when(c == "+Inf", F.lit(float("inf"))).when(plain, c.try_cast("double"))
        found = number < value if operator == "<" else number > value
    elif operator == "iwildcard":
        found = c.rlike("(?is)^" + ".*".join(re.escape(part) for part in value.split("*")) + r"\z")
    elif operator == "iin":
        found = F.lower(c).isin([v.lower() for v in value])
    else:
        found = {
            "=": lambda: c == value, "!=": lambda: c != value, "=~": lambda: c.rlike(value), "!~": lambda: ~c.rlike(value),
            "in": lambda: c.isin(value), "not in": lambda: ~c.isin(value),
        }[operator]()
    return F.coalesce(found, F.lit(False))


def tag_filter(any_of: list[list[tuple]]) -> Column:
    """True where all conditions of at least one group hold: AND binds tighter than OR."""
    return reduce(or_, (reduce(and_, (tag_condition(*c) for c in group)) for group in any_of))


# Dashboard filters by name: groups joined by OR, conditions in a group by AND.
SERIES_FILTERS = {
    "mixed": [[("job", "=", "gateway")], [("host", "=~", "-0[0-4]$"), ("metric", "!=", "mem_usage")]],
    "excluded": [[("job", "!=", "gateway"), ("metric", "!~", "^request")]],
    "bounds": [[("metric", "=", "request_latency_bucket"), ("le", ">", 0.1), ("le", "<", 5)]],
    "iwildcard": [[("host", "iwildcard", "WORKER-*-00")]],
    "iliteral_or": [[("metric", "iin", ["CPU_USAGE", "Mem_Usage"])]],
    "not_literal_or": [[("job", "not in", ["gateway", "model-server"])]],
}


def series_tag_filters(spark: SparkSession, tables_dir: str, filters: dict | None = None) -> DataFrame:
    """The series that each named tag filter selects."""
    series = raw_points(spark, tables_dir).select(*SERIES_KEY).distinct()
    names = F.array_compact(F.array(*[F.when(tag_filter(f), F.lit(name)) for name, f in (filters or SERIES_FILTERS).items()]))
    return series.select(F.explode(names).alias("filter"), *SERIES_KEY)


def host_load_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cpu usage per active task of each host and bucket, and its distance from the mean of the host's job."""
    is_cpu = F.col("metric") == "cpu_usage"
    both = _grid(spark, tables_dir, ["cpu_usage", "active_tasks"]).groupBy("host", "job", "bucket").agg(
        F.max(F.when(is_cpu, F.col("avg_value"))).alias("cpu"), F.max(F.when(~is_cpu, F.col("avg_value"))).alias("tasks"), F.max(is_cpu).alias("_has_cpu")
    )
    ratio = both.filter("_has_cpu").withColumn("cpu_per_task", F.when(F.col("tasks") != 0, F.col("cpu") / F.col("tasks")))
    peers = F.avg("cpu_per_task").over(Window.partitionBy("job", "bucket"))
    return ratio.select("host", "job", "bucket", "cpu", "tasks", "cpu_per_task", (F.col("cpu_per_task") - peers).alias("above_job"))


def _outside(value: str, band: str) -> Column:
    """Beyond the (low, high) band by more than rounding."""
    low, high, v = F.col(band)[0], F.col(band)[1], F.col(value)
    return (v < low - F.abs(low) * 1e-9) | (v > high + F.abs(high) * 1e-9)


def series_outside_percentile(spark: SparkSession, tables_dir: str, n: float = 95) -> DataFrame:
    """Cpu series whose average, or any single bucket, lies outside the percentile band of all series."""
    edges = F.array(F.lit(1 - n / 100), F.lit(n / 100))
    g = _grid(spark, tables_dir, ["cpu_usage"]).filter(F.col("avg_value").isNotNull())
    bands = g.groupBy("bucket").agg(F.percentile("avg_value", edges).alias("_band"))
    series = g.join(bands, "bucket").groupBy("host", "job").agg(
        F.avg("avg_value").alias("avg"), F.count(F.when(_outside("avg_value", "_band"), 1)).alias("buckets_outside")
    )
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    overall = series.agg(F.percentile("avg", edges).alias("_all")).withColumn("_one", F.lit(1))
    return series.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one").select(
        "host", "job", "avg", _outside("avg", "_all").alias("average_outside"), "buckets_outside", (F.col("buckets_outside") > 0).alias("ever_outside")
    )
