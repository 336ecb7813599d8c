"""Streaming jobs over the serving logs and the metric stream.

Sources are file streams with declared schemas (a message-queue source plugs
in the same way); sinks are Parquet tables.  ``run_available`` drives a query
until its input is consumed, which is how batch checks and restarts are run.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.session import use_utc
from vireo.sources.files import exists, is_file
from vireo.sources.tables import read_table, table_path
from vireo.sources.workspace import new_table_dir

N_BRANCHES = 3


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's files read as a stream with the table's declared schema."""
    use_utc(spark)
    schema = read_table(spark, tables_dir, name).schema
    # A stored table may be a single file; its folder is the base path of the stream.
    reader = spark.readStream.schema(schema).option("basePath", tables_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if is_file(spark, path):
        # A single-file table: a one-file glob keeps the folder as the stream's base path.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(writer, checkpoint: str):
    """Start a query on everything available now and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- ingest

def ingest_stream(raw: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Exactly-once ingest into a day-partitioned table; rows lacking puid or ts are quarantined.

    The stream's state holds 128 bits of hashes per row ever stored, so repeats are found
    however late they come, and stored rows are never read again.  The table's own list of
    finished batches makes a batch that runs again replace itself.
    """
    good = raw.filter(F.col("puid").isNotNull() & F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    bad = raw.filter(F.col("puid").isNull() | F.col("ts").isNull())
    # Hashes skip nulls, so the text of the row tells where they stand.
    row = F.to_json(F.struct(*good.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    once = good.withColumns({"_a": F.xxhash64(row), "_b": F.xxhash64(F.lit("b"), row)}).dropDuplicates(["_a", "_b"]).drop("_a", "_b")
    for rows, path, name in ((once.writeStream.partitionBy("day"), table_dir, "good"), (bad.writeStream, quarantine_dir, "bad")):
        run_available(rows.format("parquet").option("path", path).outputMode("append"), os.path.join(checkpoint_dir, name))


def prediction_log_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest request and response logs continuously; returns the stored response table."""
    work = work_dir or new_table_dir(spark, "prediction_log")
    for name in ("pred_requests", "pred_responses"):
        ingest_stream(stream_table(spark, tables_dir, name), os.path.join(work, name), os.path.join(work, name + "_quarantine"), os.path.join(work, "_checkpoints", name))
    resp = spark.read.parquet(os.path.join(work, "pred_responses"))
    return resp.select("puid", "ts", "deployment", "unit", "branch", "shape", "values", "day")


# ---------------------------------------------------------------- live series windows

def stream_series_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          window: str = "60 seconds", delay: str = "1 hour") -> DataFrame:
    """One-minute averages of every series from the metric stream, tolerating an hour of lateness.

    Windows are aggregated with a watermark; every micro-batch writes the
    windows it changed under its batch id (a replayed batch overwrites its
    own output), and readers keep the newest version of each window, so the
    table holds each window once, finished windows being final.
    """
    work = work_dir or new_table_dir(spark, "series_windows")
    out = os.path.join(work, "windows")
    pts = stream_table(spark, tables_dir, "metric_points")
    value = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    pts = pts.withWatermark("ts", delay).dropDuplicates(["name", "metric", "host", "job", "le", "ts", "value"]).withColumn("value", value)
    agg = pts.groupBy("metric", "host", "job", "le", F.window("ts", window).alias("w")).agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("n_points")
    ).select("metric", "host", "job", "le", F.col("w.start").alias("window_start"), "avg_value", "n_points")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    run_available(agg.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(work, "_checkpoint"))
    return latest_versions(spark, out, ["metric", "host", "job", "le", "window_start"])


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest row per key of a batch-id versioned table."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing written yet
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc("batch_id"))
    return versions.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- bandit state

def stream_bandit_state(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the epsilon-greedy router's state current as feedback streams in.

    The earliest rewarded feedback per request is streaming state (kept in the
    checkpoint); after every micro-batch the per-branch counts are recomputed
    from that state and the lookup tables and written as the batch's version.
    """
    from vireo.plans.serving import _bandit_inputs, bandit_state_from

    work = work_dir or new_table_dir(spark, "bandit")
    first = os.path.join(work, "first_feedback")
    result = os.path.join(work, "state")
    routes, rows, _ = _bandit_inputs(spark, tables_dir)
    fb = stream_table(spark, tables_dir, "feedback").filter(F.col("reward").isNotNull())
    earliest = fb.groupBy("puid").agg(F.min(F.struct("ts", "reward")).alias("_f")).select("puid", F.col("_f.reward").alias("reward"), F.col("_f.ts").alias("ts"))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(first, f"batch_id={batch_id}"))
        rewards = latest_versions(spark, first, ["puid"]).select("puid", "reward")
        state = bandit_state_from(routes, rows, rewards).withColumn("batch_id", F.lit(batch_id))
        state.write.mode("overwrite").parquet(os.path.join(result, f"batch_id={batch_id}"))

    run_available(earliest.writeStream.outputMode("update").foreachBatch(update), os.path.join(work, "_checkpoint"))
    return latest_versions(spark, result, ["branch"]).select("branch", "tries", "successes", "score", "best")


# ---------------------------------------------------------------- stream-stream join

def stream_feedback_join(spark: SparkSession, tables_dir: str, work_dir: str | None = None, within_hours: int = 24) -> DataFrame:
    """Responses joined to feedback that arrives within the bound; state on both sides is
    dropped once the watermarks pass the bound."""
    work = work_dir or new_table_dir(spark, "feedback_join")
    resp = stream_table(spark, tables_dir, "pred_responses").withWatermark("ts", "2 hours").dropDuplicates()
    fb = stream_table(spark, tables_dir, "feedback").withWatermark("ts", f"{within_hours + 8} hours").dropDuplicates()
    r = resp.select(F.col("puid").alias("r_puid"), "deployment", "unit", F.col("ts").alias("response_ts"))
    f = fb.select(F.col("puid").alias("f_puid"), F.col("ts").alias("feedback_ts"), "reward")
    cond = (F.col("r_puid") == F.col("f_puid")) & (F.col("feedback_ts") >= F.col("response_ts")) & (
        F.col("feedback_ts") <= F.col("response_ts") + F.expr(f"INTERVAL {within_hours} HOURS")
    )
    joined = r.join(f, cond).select(F.col("r_puid").alias("puid"), "deployment", "unit", "response_ts", "feedback_ts", "reward")
    out = os.path.join(work, "joined")
    run_available(joined.writeStream.format("parquet").option("path", out).outputMode("append"), os.path.join(work, "_checkpoint"))
    return spark.read.schema(joined.schema).parquet(out)


# ---------------------------------------------------------------- alert rules on the metric stream

def stream_alert_states(spark: SparkSession, tables_dir: str, work_dir: str | None = None, lateness_minutes: int = 30) -> DataFrame:
    """Evaluate every active rule continuously as metric points stream in.

    Each micro-batch stores its points (keyed by batch id, so a replay
    overwrites itself), advances the event-time watermark (newest point minus
    the allowed lateness) and evaluates every tick the watermark has closed
    since the last batch, seeded with the states kept from the previous
    evaluation.  Ticks advance with event time even when a series is silent,
    so silent series raise no-data.  When the input ends, the remaining ticks
    are closed.  Returns the state history: rule, tick, firing, no-data, state.
    """
    from vireo.plans import alerts

    work = work_dir or new_table_dir(spark, "stream_alerts")
    pts_dir, hist_dir, prog_dir = (os.path.join(work, d) for d in ("points", "history", "progress"))

    def progress():
        prog = latest_versions(spark, prog_dir, ["one"]) if exists(spark, prog_dir) else None
        return prog.first() if prog is not None else None

    def evaluate(until: str, batch_id: int) -> None:
        prev = progress()
        after = prev.until if prev is not None else None
        if after is not None and until <= after:
            return
        raw = spark.read.parquet(pts_dir).drop("batch_id")
        states = None
        if prev is not None:
            states = latest_versions(spark, hist_dir, ["rule_id", "tick"])
            states = alerts.current_states(states.filter(F.col("tick") <= F.to_timestamp(F.lit(after))))
        hist = alerts.alert_state_history(spark, tables_dir, initial_states=states, raw_points=raw, after=after, until=until)
        hist.select("rule_id", "tick", "firing", "no_data", "state").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(hist_dir, f"batch_id={batch_id}"))
        spark.createDataFrame([(1, until, batch_id)], "one int, until string, batch_id long").write.mode("overwrite").parquet(os.path.join(prog_dir, f"batch_id={batch_id}"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(pts_dir, f"batch_id={batch_id}"))
        newest = spark.read.parquet(pts_dir).agg(F.max("ts")).first()[0]
        if newest is None:
            return
        wm = (pd.Timestamp(newest) - pd.Timedelta(minutes=lateness_minutes)).strftime("%Y-%m-%d %H:%M:%S")
        evaluate(min(wm, alerts.TICK_END), batch_id)

    q = run_available(stream_table(spark, tables_dir, "metric_points").writeStream.foreachBatch(step), os.path.join(work, "_checkpoint"))
    # End of input: close the remaining ticks.
    last = q.lastProgress["batchId"] if q.lastProgress else 0
    if exists(spark, pts_dir):
        evaluate(alerts.TICK_END, int(last) + 1_000_000)
    return latest_versions(spark, hist_dir, ["rule_id", "tick"]).select("rule_id", "tick", "firing", "no_data", "state")
