"""Time-series kernels over long tables (series key columns, ``ts``, ``value``).

Every order-dependent operator takes explicit key columns and orders by
``ts`` inside each series, so work spreads over series; one series never
needs more than one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.time import floor_to, time_grid
from vireo.operators.relational import null_safe_join

SERIES_KEY = ["metric", "host", "job", "le"]

# Bucket-size ladder used to snap a raw interval (range / max points) up to a
# readable step: (largest raw interval in ms, step in ms).
INTERVAL_LADDER_MS = [
    (15, 10), (35, 20), (75, 50), (150, 100), (350, 200), (750, 500),
    (1500, 1000), (3500, 2000), (7500, 5000), (12500, 10000), (17500, 15000),
    (25000, 20000), (45000, 30000), (90000, 60000), (210000, 120000),
    (450000, 300000), (750000, 600000), (1050000, 900000), (1500000, 1200000),
    (2700000, 1800000), (5400000, 3600000), (9000000, 7200000),
    (16200000, 10800000), (32400000, 21600000), (86400000, 43200000),
    (172800000, 86400000), (604800000, 86400000), (1814400000, 604800000),
]
# Below this the step is 30 days, otherwise one year.
MONTH_LIMIT_MS, MONTH_MS, YEAR_MS = 3628800000, 2592000000, 31536000000


def snap_interval_ms(raw_ms: float) -> int:
    """Snap a raw bucket size up the ladder."""
    for limit, step in INTERVAL_LADDER_MS:
        if raw_ms <= limit:
            return step
    return MONTH_MS if raw_ms < MONTH_LIMIT_MS else YEAR_MS


def series_window(keys: Sequence[str], order: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def clean_points(raw: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One point per series and ts: NaN as null, the largest non-null value wins.

    Exact repeats need no separate pass: ``max`` is idempotent.  Rows are
    clustered by series first, so later per-series windows reuse the
    partitioning instead of shuffling again.
    """
    value = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    return (
        raw.select(*keys, "ts", value.alias("value"))
        .repartition(*keys)
        .groupBy(*keys, "ts")
        .agg(F.max("value").alias("value"))
    )


def series_name(metric="metric", host="host", job="job", le="le") -> Column:
    """``metric{host="H",job="J"}`` with ``,le="L"`` after job when le is set."""
    tags = F.concat(
        F.lit('{host="'), F.col(host), F.lit('",job="'), F.col(job), F.lit('"'),
        F.when(F.col(le).isNotNull(), F.concat(F.lit(',le="'), F.col(le), F.lit('"'))).otherwise(F.lit("")),
        F.lit("}"),
    )
    return F.concat(F.col(metric), tags)


def dotted_name() -> Column:
    """The scrape name ``job.host.metric``."""
    return F.concat_ws(".", "job", "host", "metric")


def bucket_average(points: DataFrame, seconds: int, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Mean of non-null values and point count per series and floor bucket."""
    return points.groupBy(*keys, floor_to("ts", seconds).alias("bucket")).agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("n_points")
    )


def on_grid(buckets: DataFrame, start: str, end: str, step_seconds: int, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every series of ``buckets`` on the full grid [start, end); missing buckets get null.

    The grid is generated per series with ``sequence`` (series x steps rows),
    then left-joined to the buckets on the series key and bucket.
    """
    series = buckets.select(*keys).distinct()
    grid = series.select(*keys, F.explode(time_grid(start, end, step_seconds)).alias("bucket"))
    vals = buckets.select(*keys, "bucket", "avg_value", F.lit(True).alias("_seen"))
    joined = null_safe_join(grid, vals, [*keys, "bucket"], "left")
    return joined.select(*keys, "bucket", "avg_value", F.col("_seen").isNull().alias("filled"))


def fill_previous_and_linear(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Add ``prev_value`` (last non-null so far) and ``linear_value`` (interpolated in time)."""
    w_back = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_fwd = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    t = F.unix_micros(F.col(order)).cast("double")
    known_t = F.when(F.col(value).isNotNull(), t)
    out = (
        df.withColumn("_v0", F.last(value, ignorenulls=True).over(w_back))
        .withColumn("_t0", F.last(known_t, ignorenulls=True).over(w_back))
        .withColumn("_v1", F.first(value, ignorenulls=True).over(w_fwd))
        .withColumn("_t1", F.first(known_t, ignorenulls=True).over(w_fwd))
    )
    interp = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (t - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))
    return (
        out.withColumn("prev_value", F.col("_v0"))
        .withColumn(
            "linear_value",
            F.when(F.col(value).isNotNull(), F.col(value)).when(F.col("_t1") > F.col("_t0"), interp),
        )
        .drop("_v0", "_t0", "_v1", "_t1")
    )


def value_at_rank(q: float, value: str = "value") -> Column:
    """Value at 1-based rank ceil(q * k) of the k non-null values (discrete percentile)."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {value})")


def reducers(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alert reducers per group: avg, sum, min, max, median, last, counts, diff, percent_diff.

    ``diff`` compares the newest two non-null values, found with a lag over the
    non-null points of each group, so no group is collected.
    """
    nn = F.col("value").isNotNull()
    w = Window.partitionBy(*keys, F.col("value").isNull()).orderBy("ts")
    with_prev = points.withColumn("_prev", F.when(nn, F.lag("value").over(w)))
    newest = F.when(nn, F.col("ts"))
    agg = with_prev.groupBy(*keys).agg(
        F.avg("value").alias("avg"),
        F.sum("value").alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.median("value").alias("median"),
        F.max_by("value", newest).alias("last"),
        F.count(F.lit(1)).alias("n_all"),
        F.count("value").alias("_nnn"),
        F.max_by(F.col("value") - F.col("_prev"), newest).alias("_diff"),
        F.max_by(F.col("_prev"), newest).alias("_prevv"),
    )
    has = F.col("_nnn") > 0
    diff = F.when(F.col("_nnn") == 1, F.lit(0.0)).when(has, F.col("_diff"))
    pct = F.when(F.col("_nnn") == 1, F.lit(0.0)).when(has & (F.col("_prevv") != 0), F.abs(F.col("_diff") / F.col("_prevv") * 100))
    return agg.select(
        *keys, "avg", "sum", "min", "max", "median", "last", "n_all",
        F.when(has, F.col("_nnn")).alias("n_non_null"),
        diff.alias("diff"), pct.alias("percent_diff"),
    )


def reducer_value(reducer: Column) -> Column:
    """Pick one reducer column of ``reducers`` output by name."""
    names = ["avg", "sum", "min", "max", "median", "last", "diff", "percent_diff"]
    out = F.when(reducer == "count", F.col("n_all").cast("double")).when(reducer == "count_non_null", F.col("n_non_null").cast("double"))
    for n in names:
        out = out.when(reducer == n, F.col(n))
    return out


def evaluate(evaluator: Column, params: Column, value: Column) -> Column:
    """Alert evaluators: strict comparisons, bounds in either order, false on null;
    ``no_value`` is true exactly on null."""
    p0, p1 = params.getItem(0), params.getItem(1)
    lo, hi = F.least(p0, p1), F.greatest(p0, p1)
    res = (
        F.when(evaluator == "gt", value > p0)
        .when(evaluator == "lt", value < p0)
        .when(evaluator == "within_range", (value > lo) & (value < hi))
        .when(evaluator == "outside_range", (value < lo) | (value > hi))
        .when(evaluator == "no_value", value.isNull())
    )
    return F.coalesce(res, F.lit(False))
