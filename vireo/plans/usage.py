"""Usage of hosts and jobs: percentiles over long windows, memory of busy hosts, change around marked regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.time import US_PER_SEC, floor_to, time_grid, ts_lit
from vireo.operators.relational import null_safe_join
from vireo.operators.series import bucket_average, dotted_name, on_grid
from vireo.plans.annotations import annotation_regions
from vireo.plans.metrics import FIVE_MIN, HOST_KEY, RANGE_END, RANGE_START, points

USAGE_METRICS = ["cpu_usage", "mem_usage", "active_tasks"]
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Rank errors of a sketch of this size stay below 0.4 % in 99 of 100 cases, and practically always below 1 %.
SKETCH_SIZE = 800


def quantiles_over_time(pts: DataFrame, keys: list[str], start: str, end: str, step: int, steps: int, quantiles: dict[str, float]) -> DataFrame:
    """Approximate quantiles of the last ``steps`` * ``step`` seconds at every tick in (start, end].

    Points are reduced to one mergeable sketch per step.  Steps are cut into blocks as long
    as the window, so a window is the end of one block and the beginning of the next; both
    are running merges, and a tick costs one merge however long the window is.
    """
    tick = floor_to(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"), step) + F.make_dt_interval(secs=F.lit(step))
    first = ts_lit(start) - F.make_dt_interval(secs=F.lit(step * steps))
    wanted = pts.filter(F.col("value").isNotNull() & (F.col("ts") > first) & (F.col("ts") <= ts_lit(end))).select(*keys, tick.alias("tick"), "value")
    ticks = F.sequence(first + F.make_dt_interval(secs=F.lit(step)), ts_lit(end), F.make_dt_interval(secs=F.lit(step)))
    # Steps without points get an empty sketch, so that rows can be counted back.
    empty = wanted.select(*keys).distinct().select(*keys, F.explode(ticks).alias("tick"), F.lit(None).cast("double").alias("value"))
    sketches = wanted.unionByName(empty).groupBy(*keys, "tick").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("_sketch")).repartition(*keys)

    number = F.floor(F.unix_seconds("tick") / step)
    block = Window.partitionBy(*keys, "_block").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.kll_merge_agg_double("_sketch", SKETCH_SIZE)
    halves = sketches.withColumn("_block", F.floor(number / steps)).select(
        *keys, "tick", (number % steps == steps - 1).alias("_full"),
        merged.over(block.orderBy("tick")).alias("_head"), merged.over(block.orderBy(F.desc("tick"))).alias("_tail"),
    )
    tail = F.lag("_tail", steps - 1).over(Window.partitionBy(*keys).orderBy("tick"))
    window = F.when(F.col("_full"), F.col("_head")).otherwise(F.kll_sketch_merge_double("_head", tail))
    found = halves.select(*keys, "tick", window.alias("_window")).filter(F.col("tick") > ts_lit(start))
    found = found.withColumn("n", F.kll_sketch_get_n_double("_window")).filter(F.col("n") > 0)
    return found.select(*keys, "tick", "n", *[F.kll_sketch_get_quantile_double("_window", F.lit(q)).alias(name) for name, q in quantiles.items()])


def rolling_usage_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of each host's cpu, memory and tasks over the last 24 hours, every five minutes."""
    return quantiles_over_time(points(spark, tables_dir, USAGE_METRICS), ["metric", *HOST_KEY], RANGE_START, RANGE_END, FIVE_MIN, 24 * 3600 // FIVE_MIN, QUANTILES)


def companion_series(pts: DataFrame, above: float, metric: str, companion: str) -> DataFrame:
    """Names of the series beside those of ``metric`` that peak above a value: the same name ending in ``companion``."""
    peaks = pts.filter(F.col("metric") == metric).groupBy(dotted_name().alias("name")).agg(F.max("value").alias("_peak")).filter(F.col("_peak") > above)
    return peaks.select(F.concat(F.expr(f"left(name, length(name) - {len(metric)})"), F.lit(companion)).alias("name"))


def busy_host_memory(spark: SparkSession, tables_dir: str, above: float = 90.0) -> DataFrame:
    """Memory use, every five minutes, of hosts whose cpu usage peaked above a limit; a zero line if there is none."""
    names = companion_series(points(spark, tables_dir, ["cpu_usage"]), above, "cpu_usage", "mem_usage")
    memory = points(spark, tables_dir, ["mem_usage"]).join(names, dotted_name() == names["name"], "left_semi")
    lines = on_grid(bucket_average(memory, FIVE_MIN), RANGE_START, RANGE_END, FIVE_MIN).select(
        dotted_name().alias("name"), *HOST_KEY, "bucket", F.col("avg_value").alias("value")
    )
    nothing = F.lit(None).cast("string")
    zero = spark.range(1).join(memory.select(F.lit(0).cast("bigint").alias("id")).limit(1), "id", "left_anti").select(
        F.lit("constantLine(0)").alias("name"), nothing.alias("host"), nothing.alias("job"),
        F.explode(time_grid(RANGE_START, RANGE_END, FIVE_MIN)).alias("bucket"), F.lit(0.0).alias("value"),
    )
    return lines.unionByName(zero)


def _time_parts(first: str, last: str) -> Column:
    """A span of microseconds as whole hours, whole minutes and parts of minutes: (unit, start)."""
    hour, minute = 3600 * US_PER_SEC, 60 * US_PER_SEC
    a, b = F.col(first), F.col(last)

    def starts(lo, hi, unit):
        return F.sequence(lo - F.pmod(lo, F.lit(unit)), hi, F.lit(unit))

    def part(unit: str, start):
        return F.struct(F.lit(unit).alias("unit"), start.alias("start"))

    def inside(start, unit):
        return (start >= a) & (start + unit - 1 <= b)

    def minutes(h):
        return F.transform(starts(F.greatest(a, h), F.least(b, h + hour - 1), minute), lambda m: F.when(inside(m, minute), part("minute", m)).otherwise(part("point", m)))

    return F.flatten(F.transform(starts(a, b, hour), lambda h: F.when(inside(h, hour), F.array(part("hour", h))).otherwise(minutes(h))))


def span_totals(pts: DataFrame, spans: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """Sum and number of ``pts.value`` per span and group; spans hold ``keys``, ``first`` and ``last`` (microseconds, both included).

    Spans are put together from totals per hour and minute; single points are
    compared only in the minutes that a span cuts.
    """
    at = F.unix_micros("ts")
    amounts = [F.sum("value").alias("_sum"), F.count("value").alias("_n")]

    def totals(unit: str, seconds: int, by: Column):
        start = at - F.pmod(at, F.lit(seconds * US_PER_SEC))
        return pts.groupBy(group, F.lit(unit).alias("unit"), start.alias("start"), by.alias("_at")).agg(*amounts)

    whole = F.lit(None).cast("bigint")
    parts = totals("hour", 3600, whole).unionByName(totals("minute", 60, whole)).unionByName(totals("point", 60, at))
    pieces = spans.filter(F.col("first") <= F.col("last")).select(*keys, "first", "last", F.explode(_time_parts("first", "last")).alias("p")).select(*keys, "first", "last", "p.*")
    hit = parts.join(pieces, ["unit", "start"]).filter(F.col("_at").isNull() | F.col("_at").between(F.col("first"), F.col("last")))
    return hit.groupBy(*keys, group).agg(F.sum("_sum").alias("sum"), F.sum("_n").alias("n"))


def marked_region_impact(spark: SparkSession, tables_dir: str, margin: int = 1800) -> DataFrame:
    """Each job's mean cpu usage before, during and after every marked region."""
    pts = points(spark, tables_dir, ["cpu_usage"]).filter(F.col("value").isNotNull()).select("job", "ts", "value")
    regions = annotation_regions(spark, tables_dir).select("region_id", "ts", "ts_end")
    a, b, beside = F.unix_micros("ts"), F.unix_micros("ts_end"), margin * US_PER_SEC
    spans = regions.select("region_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("span"), first.alias("first"), last.alias("last"))
        for name, first, last in [("before", a - beside, a - 1), ("during", a, b), ("after", b + 1, b + beside)]
    ])).alias("s")).select("region_id", "s.*")
    sums = span_totals(pts, spans, "job", ["region_id", "span"]).groupBy("region_id", "job").agg(*[
        F.max(F.when(F.col("span") == name, F.struct((F.col("sum") / F.col("n")).alias("mean"), "n"))).alias(f"_{name}") for name in ("before", "during", "after")
    ])
    # The report has a row for every region and job, so this product is its own size.
    rows = null_safe_join(regions.crossJoin(pts.select("job").distinct()), sums, ["region_id", "job"], "left")
    before, during = F.col("_before.mean"), F.col("_during.mean")
    return rows.select(
        "region_id", "job", "ts", "ts_end", before.alias("before"), during.alias("during"), F.col("_after.mean").alias("after"),
        *[F.coalesce(f"_{name}.n", F.lit(0)).alias(f"n_{name}") for name in ("before", "during", "after")],
        F.when(before != 0, 100 * (during - before) / before).alias("change_percent"),
    )
