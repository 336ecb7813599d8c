"""Alert rules evaluated for every rule and every tick at once.

Look-back windows begin and end on a common step of all rules.  Each series is therefore reduced
once per step, and the windows of a tick combine those parts: a point is read
once, however many rules and ticks look at it.  Only medians need the values themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.text import glob_match
from vireo.functions.time import ts_lit
from vireo.operators.relational import null_safe_join
from vireo.operators.series import SERIES_KEY, clean_points, evaluate, reducer_value
from vireo.sources.tables import read_table
from vireo.sources.workspace import materialize, new_table_dir

# Rules tick from this origin in steps of their frequency, up to the range end.
TICK_ORIGIN, TICK_END = "2018-01-20 00:00:00", "2018-01-22 00:00:00"
US = 1_000_000
INITIAL_STATE = "pending"


def _rules(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "alert_rules").filter(~F.col("paused"))


def _conditions(spark, tables_dir) -> DataFrame:
    conds = read_table(spark, tables_dir, "alert_conditions").dropDuplicates(["rule_id", "position"])
    return conds.join(_rules(spark, tables_dir).select("rule_id", "frequency_sec"), "rule_id")


def _ticks_of(freq_col: str = "frequency_sec", after: str | None = None, until: str | None = None):
    """Array of tick timestamps of a rule, optionally only those in (after, until]."""
    span = (F.unix_micros(ts_lit(TICK_END)) - F.unix_micros(ts_lit(TICK_ORIGIN)))
    n = F.floor(span / (F.col(freq_col).cast("bigint") * US)).cast("int")
    ticks = F.transform(F.sequence(F.lit(1), n), lambda k: F.timestamp_micros(F.unix_micros(ts_lit(TICK_ORIGIN)) + k.cast("bigint") * F.col(freq_col).cast("bigint") * US))
    if after is not None:
        ticks = F.filter(ticks, lambda t: t > ts_lit(after))
    if until is not None:
        ticks = F.filter(ticks, lambda t: t <= ts_lit(until))
    return ticks


def _matched_series(spark, tables_dir, raw_points: DataFrame | None = None):
    conds = _conditions(spark, tables_dir)
    metrics = [r[0] for r in conds.select("metric").distinct().collect()]  # the rule table's metrics: bounded
    raw = raw_points if raw_points is not None else read_table(spark, tables_dir, "metric_points")
    pts = clean_points(raw.filter(F.col("metric").isin(*metrics)))
    series = pts.select(*SERIES_KEY).distinct()
    matched = conds.join(series, "metric").filter(glob_match(F.col("host"), F.col("host_pattern")))
    return conds, pts, matched


def _slice_parts(pts: DataFrame, step: int) -> DataFrame:
    """Each series reduced per slice of time, numbered from ``TICK_ORIGIN``.

    Windows hold both of their ends.  Even slices are therefore the instants between two
    steps of ``step`` seconds, and odd ones the time in between.
    """
    since = F.unix_micros("ts") - F.unix_micros(ts_lit(TICK_ORIGIN))
    number = 2 * F.floor(since / (step * US)) + F.when(F.pmod(since, F.lit(step * US)) == 0, 0).otherwise(1)
    known = F.col("value").isNotNull()
    # Each point brings its series' known point before it, so that differences need no order later.
    w = Window.partitionBy(*SERIES_KEY, F.col("value").isNull()).orderBy("ts")
    newest = F.struct("ts", "value", F.lag("value").over(w).alias("value_before"), F.lag("ts").over(w).alias("ts_before"))
    return pts.withColumn("_newest", F.when(known, newest)).groupBy(*SERIES_KEY, number.alias("slice")).agg(
        F.sum("value").alias("sum"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.max("_newest").alias("newest"), F.count(F.lit(1)).alias("n_all"), F.count("value").alias("n_known"),
    )


def _window_values(pts: DataFrame, matched: DataFrame, windows: list[tuple[int, int]], step: int, after: str | None, until: str | None) -> DataFrame:
    """The reducers but the median for each matched series, window and step: ``tick``, ``from_sec`` and ``to_sec`` name them."""
    first = F.unix_seconds(ts_lit(after or TICK_ORIGIN)) - F.unix_seconds(ts_lit(TICK_ORIGIN)) - max(f for f, _ in windows)
    last = F.unix_seconds(ts_lit(until or TICK_END)) - F.unix_seconds(ts_lit(TICK_ORIGIN))
    every = F.sequence(2 * F.floor(first / step), 2 * F.floor(last / step))
    grid = matched.select(*SERIES_KEY).distinct().withColumn("slice", F.explode(every))
    rows = _join_keys(grid, _slice_parts(pts, step), [*SERIES_KEY, "slice"]).select(*grid.columns, "sum", "min", "max", "newest", "n_all", "n_known")
    # All windows share one sort.  Long series are cut into stretches of eight windows that also read the window before them.
    lead = 2 * max(f for f, _ in windows) // step
    own, following = F.floor(F.col("slice") / (8 * lead)), F.floor((F.col("slice") + lead) / (8 * lead))
    rows = rows.withColumn("_own", own).withColumn("stretch", F.explode(F.array_distinct(F.array(own, following))))
    # Slices are few bytes but much work, so small partitions must not be merged.
    rows = rows.repartition(int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SERIES_KEY, "stretch")
    order = Window.partitionBy(*SERIES_KEY, "stretch").orderBy("slice")
    values = []
    for begin, end in windows:
        w = order.rowsBetween(-2 * begin // step, -2 * end // step)
        sums = [F.sum(c).over(w).alias(c) for c in ("sum", "n_all", "n_known")]
        values.append(F.struct(F.lit(begin).alias("from_sec"), F.lit(end).alias("to_sec"), *sums, *[f(c).over(w).alias(c) for f, c in ((F.min, "min"), (F.max, "max"), (F.max, "newest"))]))
    tick = F.timestamp_micros(F.unix_micros(ts_lit(TICK_ORIGIN)) + F.col("slice") * (step * US // 2)).alias("tick")
    seen = rows.select(*SERIES_KEY, "slice", "stretch", "_own", F.array(*values).alias("_w")).filter((F.col("slice") % 2 == 0) & (F.col("stretch") == F.col("_own")))
    seen = seen.select(*SERIES_KEY, tick, F.inline("_w")).filter(F.col("n_all") > 0 if after is None and until is None else _tick_in(after, until) & (F.col("n_all") > 0))
    value, before = F.col("newest.value"), F.col("newest.value_before")
    inside = F.col("newest.ts_before") >= F.col("tick") - F.make_dt_interval(secs=F.col("from_sec"))
    alone = F.col("n_known") == 1
    return seen.select(
        *SERIES_KEY, "tick", "from_sec", "to_sec", (F.col("sum") / F.col("n_known")).alias("avg"), "sum", "min", "max", value.alias("last"), "n_all",
        F.when(F.col("n_known") > 0, F.col("n_known")).alias("n_non_null"),
        F.when(alone, F.lit(0.0)).when(inside, value - before).alias("diff"),
        F.when(alone, F.lit(0.0)).when(inside & (before != 0), F.abs((value - before) / before * 100)).alias("percent_diff"),
    )


def _medians(pts: DataFrame, matched: DataFrame, after: str | None, until: str | None) -> DataFrame:
    """Medians have no parts that combine: each point goes to the ticks whose windows hold it."""
    origin = F.unix_micros(ts_lit(TICK_ORIGIN))
    step = F.col("frequency_sec").cast("bigint") * US
    n_ticks = F.floor((F.unix_micros(ts_lit(TICK_END)) - origin) / step)
    first = F.greatest(F.ceil((F.unix_micros("ts") + F.col("to_sec").cast("bigint") * US - origin) / step), F.lit(1)).cast("int")
    last = F.least(F.floor((F.unix_micros("ts") + F.col("from_sec").cast("bigint") * US - origin) / step), n_ticks).cast("int")
    asked = matched.filter(F.col("reducer") == "median").select("frequency_sec", "from_sec", "to_sec", *SERIES_KEY).distinct()
    spread = null_safe_join(pts, asked, SERIES_KEY).withColumn("_lo", first).withColumn("_hi", last).filter(F.col("_lo") <= F.col("_hi"))
    spread = spread.withColumn("_k", F.explode(F.sequence("_lo", "_hi"))).withColumn("tick", F.timestamp_micros(origin + F.col("_k").cast("bigint") * step))
    keys = [*SERIES_KEY, "tick", "from_sec", "to_sec"]
    # Rules of different frequencies share ticks, so the window's median is the same for them.
    return spread.filter(_tick_in(after, until)).groupBy(*keys, "frequency_sec").agg(F.median("value").alias("median")).groupBy(*keys).agg(F.max("median").alias("median"))


def alert_condition_values(spark: SparkSession, tables_dir: str, raw_points: DataFrame | None = None,
                           after: str | None = None, until: str | None = None) -> DataFrame:
    """Each active condition, tick and matching series, reduced over the look-back window."""
    conds, pts, matched = _matched_series(spark, tables_dir, raw_points)
    # The rule tables do not grow with the data.
    used = [tuple(r) for r in conds.select("from_sec", "to_sec", "frequency_sec").distinct().collect()]
    grid = matched.select("rule_id", "position", "reducer", "from_sec", "to_sec", *SERIES_KEY, F.explode(_ticks_of(after=after, until=until)).alias("tick"))
    if not used:
        return grid.select("rule_id", "position", "tick", "host", "job", F.lit(None).cast("double").alias("value"))
    step = math.gcd(*[seconds for row in used for seconds in row])
    keys = [*SERIES_KEY, "tick", "from_sec", "to_sec"]
    values = _window_values(pts, matched, sorted({(f, t) for f, t, _ in used}), step, after, until)
    reduced = _join_keys(values, _medians(pts, matched, after, until), keys).select(*values.columns, "median")
    out = _join_keys(grid, reduced, keys)
    return out.select("rule_id", "position", "tick", "host", "job", reducer_value(F.col("reducer")).alias("value"))


def _tick_in(after, until):
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("tick") > ts_lit(after))
    if until is not None:
        cond = cond & (F.col("tick") <= ts_lit(until))
    return cond


def _join_keys(grid: DataFrame, reduced: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on the keys; ``le`` is null for most series, so it is compared null-safely."""
    r = reduced
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    c = cond[0]
    for x in cond[1:]:
        c = c & x
    return grid.join(r, c, "left")


def _condition_results(spark, tables_dir, raw_points=None, after=None, until=None) -> DataFrame:
    """Per rule, condition and tick: fired, no-data and number of matches."""
    values = alert_condition_values(spark, tables_dir, raw_points, after, until)
    conds = _conditions(spark, tables_dir)
    ev = values.join(conds.select("rule_id", "position", "evaluator", "params"), ["rule_id", "position"])
    ev = ev.withColumn("_ok", evaluate(F.col("evaluator"), F.col("params"), F.col("value")))
    per = ev.groupBy("rule_id", "position", "tick").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("n_true"),
        F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_series"),
    )
    grid = conds.select("rule_id", "position", "operator", "evaluator", "params", F.explode(_ticks_of(after=after, until=until)).alias("tick"))
    j = grid.join(per, ["rule_id", "position", "tick"], "left")
    no_series = F.col("n_series").isNull()
    null_eval = evaluate(F.col("evaluator"), F.col("params"), F.lit(None).cast("double"))
    n_matches = F.when(no_series, F.when(null_eval, 1).otherwise(0)).otherwise(F.col("n_true"))
    return j.select(
        "rule_id", "position", "operator", "tick",
        (n_matches > 0).alias("fired"),
        (no_series | (F.col("n_values") == 0)).alias("no_data"),
        n_matches.cast("bigint").alias("n_matches"),
    )


def _fold(arr: str, field: str):
    """Left-to-right and/or fold with no precedence."""
    return F.aggregate(
        F.col(arr), F.lit(None).cast("boolean"),
        lambda acc, x: F.when(acc.isNull(), x[field]).when(x["operator"] == "or", acc | x[field]).otherwise(acc & x[field]),
    )


def _rule_ticks(spark, tables_dir, raw_points=None, after=None, until=None) -> DataFrame:
    cr = _condition_results(spark, tables_dir, raw_points, after, until)
    g = cr.groupBy("rule_id", "tick").agg(
        F.array_sort(F.collect_list(F.struct("position", "operator", "fired", "no_data"))).alias("_c"),
        F.sum("n_matches").alias("n_matches"),
    )
    return g.select("rule_id", "tick", _fold("_c", "fired").alias("firing"), _fold("_c", "no_data").alias("no_data"), "n_matches")


def alert_state_history(spark: SparkSession, tables_dir: str, initial_states: DataFrame | None = None,
                        raw_points: DataFrame | None = None, after: str | None = None, until: str | None = None) -> DataFrame:
    """State of every active rule at each tick: alerting, ok, no_data or a kept state.

    ``initial_states`` (rule_id, state) seeds the state before the first tick,
    e.g. the current states kept from the previous run; default 'pending'.
    """
    rt = _rule_ticks(spark, tables_dir, raw_points, after, until).join(_rules(spark, tables_dir).select("rule_id", "no_data_state"), "rule_id")
    raw_state = F.when(F.col("firing"), F.lit("alerting")).when(F.col("no_data"), F.when(F.col("no_data_state") != "keep_state", F.col("no_data_state"))).otherwise(F.lit("ok"))
    w = Window.partitionBy("rule_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    rt = rt.withColumn("_s", raw_state)
    if initial_states is not None:
        rt = rt.join(initial_states.select("rule_id", F.col("state").alias("_init")), "rule_id", "left")
        init = F.coalesce(F.col("_init"), F.lit(INITIAL_STATE))
    else:
        init = F.lit(INITIAL_STATE)
    state = F.coalesce(F.last("_s", ignorenulls=True).over(w), init)
    return rt.select("rule_id", "tick", "firing", "no_data", state.alias("state"), "n_matches")


def current_states(history: DataFrame) -> DataFrame:
    """The latest state per rule, kept for the next run."""
    return history.groupBy("rule_id").agg(F.max_by("state", "tick").alias("state"), F.max("tick").alias("tick"))


def alert_current_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state each active rule ends in, kept to seed the next evaluation run."""
    return current_states(alert_state_history(spark, tables_dir))


def _history(spark, tables_dir):
    return alert_state_history(spark, tables_dir)


def alert_state_history_rows(spark: SparkSession, tables_dir: str, states_dir: str | None = None) -> DataFrame:
    """One row per active rule and tick with its state.

    The state each rule ends in is written to ``states_dir``, from where the next run can
    read its ``initial_states``.
    """
    history = materialize(_history(spark, tables_dir).select("rule_id", "tick", "firing", "no_data", "state"), "alert_history")
    current_states(history).write.mode("overwrite").parquet(states_dir or new_table_dir(spark, "alert_states"))
    return history


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state change; no notification for pending to ok."""
    h = _history(spark, tables_dir)
    w = Window.partitionBy("rule_id").orderBy("tick")
    h = h.withColumn("prev_state", F.coalesce(F.lag("state").over(w), F.lit(INITIAL_STATE)))
    ch = h.filter(F.col("state") != F.col("prev_state"))
    notify = ~((F.col("prev_state") == "pending") & (F.col("state") == "ok"))
    return ch.select("rule_id", "tick", "prev_state", F.col("state").alias("new_state"), notify.alias("notify"), "n_matches")


def sustained_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing only after the combined condition held at every tick for the rule's hold time."""
    rt = _rule_ticks(spark, tables_dir).join(_rules(spark, tables_dir).select("rule_id", "for_sec"), "rule_id")
    w = Window.partitionBy("rule_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    rt = rt.withColumn("_run", F.sum(F.when(F.col("firing"), 0).otherwise(1)).over(w))
    run_start = F.min(F.when(F.col("firing"), F.col("tick"))).over(Window.partitionBy("rule_id", "_run"))
    rt = rt.withColumn("run_start", F.when(F.col("firing"), run_start))
    held = (F.unix_seconds("tick") - F.unix_seconds("run_start")).cast("bigint")
    return rt.select(
        "rule_id", "tick", "firing", "run_start", held.alias("held_sec"),
        F.coalesce(F.col("firing") & (held >= F.col("for_sec")), F.lit(False)).alias("sustained"),
    )
