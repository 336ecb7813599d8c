"""Jobs over the model-serving logs: request tensors, routing, ensembles, bandits, feedback, scores.

The serving layer answers one request at a time; here every step runs over
whole request, response and feedback tables.  Random choices are hashes of
the request id and a seed, so reruns and retries agree and results do not
depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from vireo.functions.json_paths import json_leaves
from vireo.operators.evaluation import auc, classification_metrics
from vireo.operators.relational import null_safe_join
from vireo.operators.series import value_at_rank
from vireo.sources.tables import read_table

SEED = 42
N_BRANCHES = 3
TWO_63 = float(2**63)


def uniform(key, seed: int = SEED):
    """Deterministic draw in [0, 1) from a key column and a seed."""
    h = F.xxhash64(F.lit(str(seed)), F.col(key) if isinstance(key, str) else key)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / TWO_63


def requests(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "pred_requests")


def responses(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "pred_responses")


def feedback(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "feedback")


def earliest(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order`` (a window limited to rank 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def first_feedback(spark, tables_dir, field: str) -> DataFrame:
    """Per puid, the earliest feedback row with non-null ``field`` (ties: the smaller value)."""
    fb = feedback(spark, tables_dir).filter(F.col(field).isNotNull())
    return earliest(fb, ["puid"], [F.asc("ts"), F.asc(field)])


# ---------------------------------------------------------------- tensors

def _well_formed():
    r, c = F.col("shape")[0], F.col("shape")[1]
    return F.coalesce((F.size("shape") == 2) & (r > 0) & (c > 0) & (F.size("values") == r * c), F.lit(False))


def split_instances(reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Request tensors to one row per instance, and the malformed requests set aside."""
    d = reqs.dropDuplicates()
    good = d.filter(_well_formed())
    c = F.col("shape")[1]
    inst = good.select("puid", "ts", "deployment", "values", c.alias("_c"), F.explode(F.sequence(F.lit(0), F.col("shape")[0] - 1)).alias("row_idx"))
    inst = inst.select("puid", "ts", "deployment", F.col("row_idx").cast("int"), F.slice("values", F.col("row_idx") * F.col("_c") + 1, F.col("_c")).alias("features"))
    return inst, d.filter(~_well_formed())


def request_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request instance with its feature vector."""
    return split_instances(requests(spark, tables_dir))[0]


def request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose values do not match their shape."""
    return split_instances(requests(spark, tables_dir))[1]


def rows_to_tensor(instances: DataFrame) -> DataFrame:
    """Instances back to one flattened tensor per request (inverse of ``request_instances``)."""
    g = instances.groupBy("puid", "ts", "deployment").agg(F.array_sort(F.collect_list(F.struct("row_idx", "features"))).alias("_r"))
    return g.select("puid", "ts", "deployment",
                    F.array(F.size("_r"), F.size(F.col("_r")[0]["features"])).alias("shape"),
                    F.flatten(F.transform("_r", lambda x: x["features"])).alias("values"))


def minmax_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale every request tensor to [0, 1] by the minimum and maximum of its cells."""
    d = requests(spark, tables_dir).groupBy("puid", "ts").agg(F.min("values").alias("values"))
    lo, hi = F.array_min("values"), F.array_max("values")
    d = d.select("puid", "ts", "values", lo.alias("lo"), hi.alias("hi"))
    scaled = F.transform("values", lambda v: F.when(v.isNull(), F.lit(None).cast("double"))
                         .when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((v - F.col("lo")) / (F.col("hi") - F.col("lo"))))
    return d.select("puid", "ts", "lo", "hi", scaled.alias("scaled"))


def _row_mean(features: str = "features"):
    nn = F.filter(features, lambda x: x.isNotNull())
    return F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0.0), lambda a, x: a + x) / F.size(nn))


def mean_classifier_scores(spark: SparkSession, tables_dir: str, offset: float = 0.0) -> DataFrame:
    """Sigmoid of each instance's feature mean against the mean over all instances."""
    inst = request_instances(spark, tables_dir).withColumn("mean_value", _row_mean())
    th = inst.agg((F.avg("mean_value") + offset).alias("_th")).withColumn("_one", F.lit(1))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    j = inst.withColumn("_one", F.lit(1)).join(F.broadcast(th), "_one")
    return j.select("puid", "ts", "row_idx", "mean_value", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("mean_value") - F.col("_th"))))).alias("score"))


def mahalanobis_outlier_scores(spark: SparkSession, tables_dir: str, n_components: int = 3, n_features: int = 4) -> DataFrame:
    """Squared Mahalanobis distance of each instance in the top principal components of its deployment.

    Means and covariances are sums over all instances (one aggregation);
    only the small per-deployment matrices are decomposed, in Python.
    """
    inst = request_instances(spark, tables_dir).dropDuplicates()
    inst = inst.filter((F.size("features") == n_features) & F.forall("features", lambda x: x.isNotNull()))
    sums = [F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(n_features)]
    cross = [F.sum(F.col("features")[i] * F.col("features")[j]).alias(f"c{i}_{j}") for i in range(n_features) for j in range(i, n_features)]
    stats = inst.groupBy("deployment").agg(F.count(F.lit(1)).alias("n"), *sums, *cross)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n = r["n"]
            mu = np.array([r[f"s{i}"] for i in range(n_features)]) / n
            exx = np.zeros((n_features, n_features))
            for i in range(n_features):
                for j in range(i, n_features):
                    exx[i, j] = exx[j, i] = r[f"c{i}_{j}"] / n
            cov = exx - np.outer(mu, mu)
            vals, vecs = np.linalg.eigh(cov)
            order = np.argsort(vals)[::-1][:n_components]
            comps = [vecs[:, k].tolist() for k in order if vals[k] > 1e-12 * max(1.0, abs(vals).max())]
            lams = [float(vals[k]) for k in order if vals[k] > 1e-12 * max(1.0, abs(vals).max())]
            out.append({"deployment": r["deployment"], "mu": mu.tolist(), "comps": comps, "lams": lams})
        return pd.DataFrame(out, columns=["deployment", "mu", "comps", "lams"])

    params = stats.groupBy("deployment").applyInPandas(
        decompose, "deployment string, mu array<double>, comps array<array<double>>, lams array<double>"
    )
    j = inst.join(params, "deployment")
    centered = F.zip_with("features", "mu", lambda x, m: x - m)
    proj = F.transform("comps", lambda v: F.aggregate(F.zip_with(v, centered, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))
    score = F.aggregate(F.zip_with(proj, "lams", lambda p, lam: p * p / lam), F.lit(0.0), lambda s, x: s + x)
    return j.select("puid", "ts", "row_idx", "deployment", score.alias("outlier_score"))


# ---------------------------------------------------------------- routing and bandits

def ab_route_assignment(spark: SparkSession, tables_dir: str, ratio_a: float = 0.5, deployment: str = "ranker") -> DataFrame:
    """Branch 0 when the request's draw is at most ``ratio_a``, else 1."""
    p = requests(spark, tables_dir).filter(F.col("deployment") == deployment).select("puid").distinct()
    return p.select("puid", F.when(uniform("puid") <= ratio_a, 0).otherwise(1).cast("int").alias("branch"))


def bandit_state_from(routes: DataFrame, request_rows: DataFrame, rewards: DataFrame, n_branches: int = N_BRANCHES) -> DataFrame:
    """Successes, tries, score and best branch from (puid, branch), (puid, rows) and (puid, reward)."""
    credited = routes.join(request_rows, "puid").join(rewards, "puid")
    per = credited.groupBy("branch").agg(
        F.sum("rows").alias("tries"), F.sum(F.floor(F.col("reward") * F.col("rows"))).alias("successes")
    )
    spark = routes.sparkSession
    branches = spark.range(n_branches).select(F.col("id").cast("int").alias("branch"))
    s = branches.join(per, "branch", "left").select(
        "branch", F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries"), F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes")
    )
    s = s.withColumn("score", (F.col("successes") + 1) / (F.col("tries") + 1))
    # n_branches rows: one ordered window over them is bounded.
    best = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("branch"))) == 1
    return s.withColumn("best", best)


def _bandit_inputs(spark, tables_dir):
    routes = earliest(responses(spark, tables_dir).filter(F.col("unit") == "eg-router"), ["puid"], [F.asc("ts"), F.asc("branch")]).select("puid", "branch")
    rows = earliest(requests(spark, tables_dir), ["puid"], [F.asc("ts")]).select("puid", F.col("shape")[0].cast("bigint").alias("rows"))
    rewards = first_feedback(spark, tables_dir, "reward").select("puid", "reward")
    return routes, rows, rewards


def bandit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epsilon-greedy router state from its routing decisions and the rewards fed back."""
    return bandit_state_from(*_bandit_inputs(spark, tables_dir))


def epsilon_greedy_routing(spark: SparkSession, tables_dir: str, epsilon: float = 0.1, deployment: str = "ranker-canary") -> DataFrame:
    """The bandit's best branch, or with probability epsilon one of the other branches."""
    p = requests(spark, tables_dir).filter(F.col("deployment") == deployment).select("puid").distinct()
    best = bandit_state(spark, tables_dir).filter("best").select(F.col("branch").alias("_best"), F.lit(1).alias("_one"))
    # One best branch: a one-row table.
    j = p.withColumn("_one", F.lit(1)).join(F.broadcast(best), "_one")
    explore = uniform("puid", SEED) < epsilon
    other = F.floor(uniform("puid", SEED + 1) * (N_BRANCHES - 1)).cast("int")
    branch = F.when(explore, (F.col("_best") + 1 + other) % N_BRANCHES).otherwise(F.col("_best"))
    return j.select("puid", branch.cast("int").alias("branch"), explore.alias("explored"))


# ---------------------------------------------------------------- ensembles and feedback

def _earliest_outputs(spark, tables_dir, deployment: str | None = None) -> DataFrame:
    r = responses(spark, tables_dir).filter(F.col("values").isNotNull())
    if deployment:
        r = r.filter(F.col("deployment") == deployment)
    return earliest(r, ["puid", "unit"], [F.asc("ts")])


def _ensemble(spark, tables_dir, units: list[str], deployment: str) -> DataFrame:
    out = _earliest_outputs(spark, tables_dir, deployment).filter(F.col("unit").isin(*units))
    g = out.groupBy("puid").agg(F.array_sort(F.collect_list(F.struct("unit", "values"))).alias("_o"))
    g = g.filter(F.size("_o") == len(units))
    sizes = F.transform("_o", lambda o: F.size(o["values"]))
    return g.withColumn("_same", F.array_min(sizes) == F.array_max(sizes))


def average_outputs(arrays_col: str):
    """Element-wise mean of equally long arrays; null where any input is null."""
    first = F.col(arrays_col)[0]["values"]
    n = F.size(arrays_col)
    return F.transform(first, lambda _, i: F.aggregate(F.col(arrays_col), F.lit(0.0), lambda a, o: a + o["values"][i]) / n)


def average_ensemble(spark: SparkSession, tables_dir: str, units=("model-b", "model-c"), deployment: str = "ranker") -> DataFrame:
    """Element-wise average of the child models' outputs; mismatched shapes go to ``average_ensemble_errors``."""
    g = _ensemble(spark, tables_dir, list(units), deployment).filter("_same")
    return g.select("puid", F.size("_o").cast("int").alias("n_models"), average_outputs("_o").alias("values"))


def average_ensemble_errors(spark: SparkSession, tables_dir: str, units=("model-b", "model-c"), deployment: str = "ranker") -> DataFrame:
    """Requests whose child outputs differ in shape."""
    g = _ensemble(spark, tables_dir, list(units), deployment).filter(~F.col("_same"))
    return g.select("puid", F.lit("child outputs differ in shape").alias("error"))


def feedback_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each reward to every unit on the request's route and total per unit."""
    fb = earliest(feedback(spark, tables_dir), ["puid"], [F.asc("ts"), F.asc_nulls_last("reward")]).select("puid", "reward")
    route = responses(spark, tables_dir).select("puid", "deployment", "unit").distinct()
    j = fb.join(route, "puid")
    return j.groupBy("deployment", "unit").agg(
        F.count(F.lit(1)).alias("feedback_count"), F.count("reward").alias("reward_count"),
        F.sum("reward").alias("reward_sum"), F.try_divide(F.sum("reward"), F.nullif(F.count("reward"), F.lit(0))).alias("mean_reward"),
    )


def _scored_pairs(spark, tables_dir) -> DataFrame:
    out = _earliest_outputs(spark, tables_dir)
    truth = first_feedback(spark, tables_dir, "truth").select("puid", "truth")
    return out.join(truth, "puid")


def prediction_quality_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, log loss and RMSE of each served model against fed-back truth."""
    pairs = _scored_pairs(spark, tables_dir).withColumn("score", F.col("values")[0])
    return classification_metrics(pairs, "truth", "score", ["deployment", "unit"])


def prediction_summary(spark: SparkSession, tables_dir: str, max_mean_abs_err: float = 0.5) -> DataFrame:
    """Per model: count and means of per-element errors, with a pass/fail validation."""
    pairs = _scored_pairs(spark, tables_dir)
    e = pairs.select("deployment", "unit", "truth", F.explode("values").alias("s")).filter(F.col("s").isNotNull())
    agg = e.groupBy("deployment", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_score"),
        F.avg(F.abs(F.col("s") - F.col("truth"))).alias("mean_abs_err"), F.avg((F.col("s") - F.col("truth")) ** 2).alias("mean_sq_err"),
    )
    units = pairs.select("deployment", "unit").distinct()
    j = units.join(agg, ["deployment", "unit"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return j.select("deployment", "unit", n.alias("n"), "mean_score", "mean_abs_err", "mean_sq_err",
                    F.coalesce((n > 0) & (F.col("mean_abs_err") < max_mean_abs_err), F.lit(False)).alias("passed"))


def request_tags_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON tags of each request as dotted columns."""
    r = requests(spark, tables_dir)
    m = F.from_json("tags", MapType(StringType(), StringType()))
    return r.select("puid", "ts", m.alias("_m")).select(
        "puid", "ts", F.col("_m")["client"].alias("tags_client"), F.col("_m")["region"].alias("tags_region"),
        F.size("_m").cast("int").alias("_n"),
    ).select("puid", "ts", "tags_client", "tags_region", F.when(F.col("_n") >= 0, F.col("_n")).alias("n_keys"))


def request_tag_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per deployment and tag value, for every key that clients send at any depth."""
    r = requests(spark, tables_dir).filter(F.col("puid").isNotNull()).select("deployment", "puid", "tags")
    # Requests share few different texts, so each text is taken apart once.
    pairs = r.select("tags").filter(F.col("tags").isNotNull()).distinct().select("tags", F.explode(json_leaves("tags")).alias("p"))
    tagged = r.join(pairs, "tags").groupBy("deployment", F.col("p.path").alias("tag"), F.col("p.value").alias("value"))
    everyone = r.groupBy("deployment").agg(F.count_distinct("puid").alias("_all"))
    return null_safe_join(tagged.agg(F.count_distinct("puid").alias("requests")), everyone, ["deployment"]).select(
        "deployment", "tag", "value", "requests", (F.col("requests") / F.col("_all")).alias("share")
    )


def route_reward_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reward per branch of each router, and its distance from branch 0 with a 95 % interval."""
    first = F.struct(F.col("ts").isNull(), "ts", "branch")
    routes = responses(spark, tables_dir).filter(F.col("branch").isNotNull() & F.col("puid").isNotNull()).groupBy("deployment", "unit", "puid").agg(F.min(first)["branch"].alias("branch"))
    known = feedback(spark, tables_dir).filter(F.col("reward").isNotNull() & ~F.isnan("reward"))
    rewards = known.groupBy("puid").agg(F.min(F.struct(F.col("ts").isNull(), "ts", "reward"))["reward"].alias("reward"))
    per = routes.join(rewards, "puid", "left").groupBy("deployment", "unit", "branch").agg(
        F.count(F.lit(1)).alias("requests"), F.count("reward").alias("rewarded"), F.avg("reward").alias("mean_reward"), F.stddev_samp("reward").alias("deviation")
    )
    # A router has a handful of branches, one row each.
    router = Window.partitionBy("deployment", "unit")

    def of_first(c):
        return F.max(F.when(F.col("branch") == 0, c)).over(router)

    variance = F.col("deviation") ** 2 / F.col("rewarded")
    per = per.withColumn("difference", F.when(F.col("branch") != 0, F.col("mean_reward") - of_first(F.col("mean_reward"))))
    reach = 1.96 * F.sqrt(variance + of_first(variance))
    return per.select("*", (F.col("difference") - reach).alias("low"), (F.col("difference") + reach).alias("high"))


def serving_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, retries, unanswered requests, response time and reward per deployment and hour of the request."""
    requests = read_table(spark, tables_dir, "pred_requests").groupBy("puid").agg(
        F.min(F.struct("ts", "deployment")).alias("_first"), (F.count_distinct("ts") - 1).alias("_retries")
    )
    answers = read_table(spark, tables_dir, "pred_responses").groupBy("puid").agg(F.min("ts").alias("_answered"))
    rewards = read_table(spark, tables_dir, "feedback").filter(F.col("reward").isNotNull()).groupBy("puid").agg(F.min(F.struct("ts", "reward"))["reward"].alias("_reward"))
    ms = (F.unix_micros("_answered") - F.unix_micros("_first.ts")) / 1000
    joined = requests.join(answers, "puid", "left").join(rewards, "puid", "left").withColumn("_ms", ms)
    return joined.groupBy(F.col("_first.deployment").alias("deployment"), F.date_trunc("hour", "_first.ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_retries").alias("retries"),
        F.count(F.when(F.col("_answered").isNull(), 1)).alias("unanswered"), value_at_rank(0.95, "_ms").alias("p95_ms"),
        F.count("_reward").alias("rewarded"), F.avg("_reward").alias("mean_reward"),
    )
