"""Checks, profiles, partition bookkeeping and reports over the player log and other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.time import PLAY_TIME_FORMAT, floor_to, parse_servertime, time_grid, ts_lit
from vireo.operators.quality import all_truthy, profile_columns, raise_if_failed, ratio_check, within_tolerance
from vireo.operators.relational import top_k_per_group
from vireo.plans.recommender import IMPRESSION_MS, valid_plays
from vireo.sources.delimited import rewrite_days
from vireo.sources.playlog import PLAY_LOG_COLUMNS, is_finished_play, read_play_log, with_play_fields, write_partitioned_by_ds
from vireo.sources.tables import read_table
from vireo.sources.workspace import new_table_dir

# A sketch has 2 ** SKETCH_BITS cells; its error is about 1 %.
SKETCH_BITS = 14

# Expected delivery dates of the player log.
EXPECTED_DS = ("2017-12-30", "2018-01-26")
# The log's span in hours.
LOG_HOURS = ("2017-12-30 00:00:00", "2018-01-24 00:00:00")
# Named play-length buckets (they may overlap).
PLAY_LENGTH_BUCKETS = [
    ("short", "play_ms < 60000"),
    ("impression", "play_ms > 60000"),
    ("long", "play_ms >= 1800000"),
    ("unknown", "play_ms IS NULL"),
]


def _valid_flag():
    return F.coalesce(is_finished_play(), F.lit(False))


def _valid_parsed(spark, tables_dir) -> DataFrame:
    return with_play_fields(read_play_log(spark, tables_dir)).filter(F.col("is_valid") & F.col("event_ts").isNotNull())


def top_vids_per_day(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Per delivery date, the vids with the most log rows."""
    counts = read_play_log(spark, tables_dir).groupBy(F.to_date("ds").alias("ds"), "vid").agg(F.count(F.lit(1)).alias("n"))
    out = top_k_per_group(counts, ["ds"], [F.desc("n"), F.asc("vid")], size)
    return out.select("ds", F.col("rank").cast("int"), "vid", "n")


def approximate_play_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate play-length percentiles and approximate distinct devices."""
    p = _valid_parsed(spark, tables_dir)
    return p.groupBy("day").agg(
        F.count("play_ms").alias("n"),
        F.percentile_approx(F.col("play_ms").cast("double"), [0.5, 0.95, 0.99], 10000).alias("_q"),
        F.approx_count_distinct("hid", 0.02).alias("devices"),
    ).select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "devices")


def play_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays per day in named, possibly overlapping length buckets."""
    p = _valid_parsed(spark, tables_dir)
    labels = F.filter(
        F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in PLAY_LENGTH_BUCKETS]), lambda x: x.isNotNull()
    )
    return p.select("day", F.explode(labels).alias("bucket")).groupBy("day", "bucket").agg(F.count(F.lit(1)).alias("count"))


def hourly_play_counts_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays per hour over the log's span; empty hours are 0."""
    p = _valid_parsed(spark, tables_dir)
    counts = p.groupBy(floor_to("event_ts", 3600).alias("hour_ts")).agg(F.count(F.lit(1)).alias("plays"))
    grid = spark.range(1).select(F.explode(time_grid(*LOG_HOURS, 3600)).alias("hour_ts"))
    return grid.join(counts, "hour_ts", "left").select("hour_ts", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))


def latest_play_events(spark: SparkSession, tables_dir: str, size: int = 500) -> DataFrame:
    """The newest raw log rows by server time (a top-k report)."""
    p = with_play_fields(read_play_log(spark, tables_dir)).filter(F.col("event_ts").isNotNull())
    ordered = p.orderBy(
        F.desc("event_ts"), F.asc_nulls_last("hid"), F.asc_nulls_last("vid"), F.asc_nulls_last("starttime"), F.asc_nulls_last("realplaytime")
    ).limit(size)
    return ordered.select("event_ts", *PLAY_LOG_COLUMNS)


def _per_ds(spark, tables_dir) -> DataFrame:
    return read_play_log(spark, tables_dir).groupBy(F.to_date("ds").alias("ds")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(_valid_flag(), 1)).alias("valid_count"),
        F.count_distinct("hid").alias("distinct_devices"),
    )


def daily_log_checks(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Per delivery date: rows, valid plays and devices must all be present; ``strict`` fails the run if any is not."""
    d = _per_ds(spark, tables_dir).withColumnRenamed("valid_count", "valid_plays")
    checks = d.select("ds", "row_count", "valid_plays", "distinct_devices",
                      all_truthy([F.col("row_count"), F.col("valid_plays"), F.col("distinct_devices")]).alias("passed"))
    return raise_if_failed(checks) if strict else checks


def interval_check(spark: SparkSession, tables_dir: str, days_back: int = 7, threshold: float = 1.5) -> DataFrame:
    """Each day's log volume against the same day ``days_back`` earlier."""
    d = _per_ds(spark, tables_dir)
    long = d.select("ds", F.explode(F.array(
        F.struct(F.lit("row_count").alias("metric"), F.col("row_count").alias("v")),
        F.struct(F.lit("valid_count").alias("metric"), F.col("valid_count").alias("v")),
    )).alias("m")).select("ds", "m.metric", "m.v")
    earlier = long.select(F.date_add("ds", days_back).alias("ds"), "metric", F.col("v").alias("earlier"))
    j = long.join(earlier, ["ds", "metric"], "left")
    ratio, passed = ratio_check(F.col("v"), F.col("earlier"), threshold)
    return j.select("ds", "metric", F.col("v").alias("today"), "earlier", ratio.alias("ratio"), passed.alias("passed"))


def column_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored profile per delivery date and column: non-null count, total text length, approximate distinct."""
    raw = read_play_log(spark, tables_dir)
    prof = profile_columns(raw.withColumn("_ds", F.to_date("ds")), "_ds", PLAY_LOG_COLUMNS)
    path = out_dir or new_table_dir(spark, "column_profile")
    write_column_profile(prof.withColumnRenamed("_ds", "ds"), path)
    return spark.read.parquet(path).select("ds", *[c for c in prof.columns if c != "_ds"])


def write_column_profile(profile: DataFrame, path: str) -> None:
    """Store profile rows partitioned by ds; a rerun replaces only the profiled partitions."""
    profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(path)


def partition_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which expected daily partitions exist and hold at least one valid play."""
    d = _per_ds(spark, tables_dir).select("ds", "row_count", "valid_count")
    cal = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(EXPECTED_DS[0])), F.to_date(F.lit(EXPECTED_DS[1])))).alias("ds"))
    j = cal.join(d, "ds", "left")
    rc, vc = F.coalesce("row_count", F.lit(0)), F.coalesce("valid_count", F.lit(0))
    return j.select("ds", rc.cast("bigint").alias("row_count"), vc.cast("bigint").alias("valid_count"), (rc > 0).alias("exists"), (vc >= 1).alias("ready"))


def closest_partition(spark: SparkSession, tables_dir: str, first: str = "2017-12-25", last: str = "2018-01-31") -> DataFrame:
    """Nearest existing partition before, after and on either side of each target date.

    Targets and partition dates are merged in one date-ordered pass (the
    number of distinct partition dates is the number of days stored).
    """
    parts = read_play_log(spark, tables_dir).select(F.to_date("ds").alias("d")).distinct()
    targets = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("d"))
    both = parts.select("d", F.col("d").alias("p"), F.lit(0).alias("_t")).unionByName(targets.select("d", F.lit(None).cast("date").alias("p"), F.lit(1).alias("_t")))
    w_back = Window.orderBy("d", "_t").rowsBetween(Window.unboundedPreceding, 0)
    w_fwd = Window.orderBy("d", F.desc("_t")).rowsBetween(0, Window.unboundedFollowing)
    x = both.withColumn("before", F.last("p", ignorenulls=True).over(w_back)).withColumn("after", F.first("p", ignorenulls=True).over(w_fwd))
    x = x.filter(F.col("_t") == 1)
    db, da = F.datediff("d", "before"), F.datediff("after", "d")
    closest = F.when(F.col("before").isNull(), F.col("after")).when(F.col("after").isNull(), F.col("before")).when(db <= da, F.col("before")).otherwise(F.col("after"))
    return x.select(F.col("d").alias("target"), "before", "after", closest.alias("closest"))


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery date overall and among partitions holding finished plays."""
    raw = read_play_log(spark, tables_dir)
    return raw.agg(
        F.max(F.to_date("ds")).alias("max_ds"),
        F.max(F.when(F.col("playevent") == "end", F.to_date("ds"))).alias("max_ds_filtered"),
    )


def hourly_rollup_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid plays pre-aggregated per hour and item type, written as one segment a day."""
    v = valid_plays(spark, tables_dir)
    rollup = v.groupBy(floor_to("event_ts", 3600).alias("hour_ts"), "videotype").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("play_ms") > IMPRESSION_MS, 1)).alias("impressions"),
        F.coalesce(F.sum("play_ms"), F.lit(0)).cast("bigint").alias("total_play_ms"),
        F.count_distinct("hid").alias("devices"),
    )
    path = out_dir or new_table_dir(spark, "hourly_rollup")
    write_rollup_segments(rollup, path)
    return spark.read.parquet(path).select(rollup.columns)


def device_reach_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct devices per hour, day, week and month, for each item type and for all together.

    The log is read once, into hourly segments that hold a sketch of the devices seen.
    Sketches of any hours can be merged, so longer periods need the segments alone.
    """
    plays = valid_plays(spark, tables_dir).filter(F.col("hid").isNotNull())
    hourly = plays.groupBy(floor_to("event_ts", 3600).alias("hour_ts"), "videotype").agg(F.hll_sketch_agg("hid", SKETCH_BITS).alias("devices"))
    path = out_dir or new_table_dir(spark, "device_segments")
    write_rollup_segments(hourly, path)
    return reach_of_segments(spark.read.parquet(path))


def reach_of_segments(segments: DataFrame) -> DataFrame:
    """Devices per calendar period from stored hourly segments; the item type is null for all types together."""
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "hour_ts").alias("period_start")) for g in ("hour", "day", "week", "month")])
    rows = segments.select("videotype", "devices", F.inline(periods))
    merged = F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("bigint").alias("devices")
    by_type = rows.groupBy("grain", "period_start", "videotype").agg(merged)
    every = rows.groupBy("grain", "period_start").agg(merged).withColumn("videotype", F.lit(None).cast("string"))
    return by_type.unionByName(every)


def playback_error_files(spark: SparkSession, source: str, target: str, mode: str = "errorifexists") -> DataFrame:
    """Rewrite delivered log files as tab-separated files of the rows that report an error, with sortable server times."""

    def errors(rows: DataFrame) -> DataFrame:
        code = F.trim("errorcode")
        time = F.coalesce(F.date_format(parse_servertime("servertime"), PLAY_TIME_FORMAT), F.col("servertime"))
        return rows.filter((code != "") & (F.upper(code) != "NULL")).withColumns({"servertime": time, "errorcode": code})

    columns = ["ds", *(c for c in PLAY_LOG_COLUMNS if c != "ds")]
    return rewrite_days(spark, source, target, columns, errors, mode=mode)


def write_rollup_segments(rollup: DataFrame, path: str) -> None:
    """Write segments partitioned by day of hour_ts, replacing only the days written."""
    rollup.withColumn("day", F.to_date("hour_ts")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def load_play_partitions(raw: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Load (or reload) log partitions into a ds-partitioned table.

    Column names are checked first; an overwrite replaces only the partitions
    present in the batch, so reloading a day never duplicates it.
    """
    if raw.columns != PLAY_LOG_COLUMNS:
        raise ValueError(f"unexpected log columns: {raw.columns}")
    batch = raw.filter(F.col("ds").isin(*days)) if days else raw
    write_partitioned_by_ds(batch, path)


def play_events_partition_load(spark: SparkSession, tables_dir: str, reload_days=("2018-01-05", "2018-01-06", "2018-01-07")) -> DataFrame:
    """Load every partition, reload some days, and report rows per stored partition."""
    stored_columns = read_table(spark, tables_dir, "play_events").columns
    if stored_columns != PLAY_LOG_COLUMNS:
        raise ValueError(f"unexpected log columns: {stored_columns}")
    raw = read_play_log(spark, tables_dir)
    path = new_table_dir(spark, "play_events_partitioned")
    load_play_partitions(raw, path)
    load_play_partitions(raw, path, list(reload_days))
    stored = spark.read.parquet(path)
    return stored.groupBy(F.to_date("ds").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(_valid_flag(), 1)).alias("n_valid")
    )


def task_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workflow: attempt counts by state, durations, tries and start delay."""
    t = read_table(spark, tables_dir, "task_runs").dropDuplicates()

    def n_state(s):
        return F.count(F.when(F.col("state") == s, 1))

    delay = F.when(
        (F.col("try_number") == 1) & F.col("start_date").isNotNull(),
        F.unix_micros("start_date") / 1e6 - (F.unix_micros("execution_date") / 1e6 + 86400),
    )
    return t.groupBy("dag_id").agg(
        F.count_distinct("task_id", "execution_date").alias("n_instances"),
        n_state("success").alias("n_success"), n_state("failed").alias("n_failed"),
        n_state("up_for_retry").alias("n_retry"), n_state("skipped").alias("n_skipped"),
        n_state("running").alias("n_running"), F.count(F.when(F.col("state").isNull(), 1)).alias("n_unknown"),
        F.sum(F.when(F.col("state") == "success", F.col("duration"))).alias("success_duration"),
        F.sum("duration").alias("total_duration"),
        F.max("try_number").alias("max_try"),
        F.avg(delay).alias("mean_delay_sec"),
    )


def workflow_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks of scheduled runs still to be run or rerun; runs that never started count too.

    A workflow is due every 24 hours between its first and last run.
    """
    t = read_table(spark, tables_dir, "task_runs")
    last = t.groupBy("dag_id", "execution_date", "task_id").agg(F.max_by("state", "try_number").alias("state"), F.max("try_number").alias("tries"))
    due = t.groupBy("dag_id").agg(F.expr("explode(sequence(min(execution_date), max(execution_date), interval 24 hours))").alias("execution_date"))
    started = t.select("dag_id", "execution_date", F.lit(True).alias("_started")).distinct()
    slots = due.join(started, ["dag_id", "execution_date"], "full")
    tasks = t.select("dag_id", "task_id").distinct()
    plan = slots.join(tasks, "dag_id").join(last, ["dag_id", "execution_date", "task_id"], "left")
    reason = F.when(F.col("tries").isNull(), "missing").otherwise(F.coalesce("state", F.lit("unknown")))
    return plan.withColumn("reason", reason).filter(~F.col("reason").isin("success", "skipped", "running")).select(
        "dag_id", "execution_date", "task_id", "reason", F.coalesce("tries", F.lit(0)).alias("tries"), F.col("_started").isNull().alias("whole_run")
    )


def shop_count_value_check(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Per day: shops reporting revenue within ``tolerance`` of all known shops."""
    r = read_table(spark, tables_dir, "daily_revenue")
    per_day = r.groupBy("day").agg(F.count_distinct(F.when(F.col("revenue").isNotNull(), F.col("shop_id"))).alias("n_shops"))
    known = r.agg(F.count_distinct("shop_id").alias("pass_value")).withColumn("_one", F.lit(1))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    j = per_day.withColumn("_one", F.lit(1)).join(F.broadcast(known), "_one")
    return j.select("day", "n_shops", "pass_value", within_tolerance(F.col("n_shops"), F.col("pass_value"), tolerance).alias("passed"))
