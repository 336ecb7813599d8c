"""Operators on small hand-made inputs with known answers, and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from vireo.operators import relational
from vireo.operators.evaluation import auc
from vireo.operators.series import evaluate, snap_interval_ms


def test_evaluators(spark):
    # Bounds in either order; strict comparisons; false on null; no_value true on null.
    rows = [("within_range", [100.0, 1.0], 3.0, True), ("within_range", [100.0, 1.0], 300.0, False),
            ("outside_range", [1.0, 100.0], 1000.0, True), ("outside_range", [1.0, 100.0], 50.0, False),
            ("gt", [5.0], 5.0, False), ("lt", [5.0], None, False), ("no_value", [], None, True), ("no_value", [], 1.0, False)]
    df = spark.createDataFrame(rows, "ev string, p array<double>, v double, want boolean")
    got = df.select(evaluate(F.col("ev"), F.col("p"), F.col("v")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_interval_ladder():
    assert snap_interval_ms(115200) == 120000
    assert snap_interval_ms(15) == 10
    assert snap_interval_ms(10**12) == 31536000000


def test_dense_index_over_ranges(spark):
    vals = [f"v{random.Random(i).randint(0, 10**9):010d}" for i in range(400)]
    vals = sorted(set(vals))
    df = spark.createDataFrame([(v,) for v in vals], "vid string")
    got = dict(relational.dense_index(df, "vid", "pos").collect())
    assert got == {v: i + 1 for i, v in enumerate(vals)}


def test_running_total(spark):
    rows = [(f"v{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, n long").repartition(5)
    got = dict(relational.running_total(df, [F.col("name")], "total", F.col("n")).select("name", "total").collect())
    total = 0
    for name, n in rows:
        total += n
        assert got[name] == total
    assert relational.running_total(df.limit(0), [F.col("name")], "total").count() == 0


def test_global_rank_over_ranges(spark):
    rows = [(i % 7 * 1.5, f"n{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "score double, name string")
    got = relational.global_rank(df, [(F.col("score"), True), (F.col("name"), False)], "r").collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.score, r.name) for r in sorted(got, key=lambda r: r.r)] == expect


def test_auc_against_pairs(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.random() < 0.4), round(rnd.random(), 1)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, y double, s double")
    got = {r.g: r.auc for r in auc(df, "y", "s", ["g"]).collect()}
    for g in ("a", "b"):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
        assert got[g] == round(brute, 4)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.5)], "y double, s double")
    assert auc(df, "y", "s").first().auc is None


def test_counter_increase_examples(spark, tmp_path):
    from vireo.plans.metrics import counter_increase

    t0 = dt.datetime(2018, 1, 20)
    rows = []
    # Hand-made counters with known increases: 14, 19 and 17.
    for host, vals in [("h1", [1, 3, None, 10, 15]), ("h2", [1, 5, 10, 0, 10]), ("h3", [1, 2, 10, 8])]:
        rows += [("requests_total", host, "j", None, t0 + dt.timedelta(minutes=i), None if v is None else float(v), "x") for i, v in enumerate(vals)]
    spark.createDataFrame(rows, "metric string, host string, job string, le string, ts timestamp, value double, name string").write.parquet(str(tmp_path / "metric_points.parquet"))
    got = {r.host: r.increase for r in counter_increase(spark, str(tmp_path)).collect()}
    assert got == {"h1": 14.0, "h2": 19.0, "h3": 17.0}


def test_average_outputs(spark):
    from vireo.plans.serving import average_outputs

    df = spark.createDataFrame([([("u1", [1.0, 1.0]), ("u2", [1.0, 0.5]), ("u3", [2.2, 0.9])],)], "o array<struct<unit:string,values:array<double>>>")
    got = df.select(average_outputs("o").alias("v")).first().v
    assert got == pytest.approx([1.4, 0.8])


def test_closest_partition_example(spark, tmp_path):
    from vireo.plans.logchecks import closest_partition
    from vireo.sources.playlog import PLAY_LOG_COLUMNS

    days = ["2017-04-24", "2017-04-25", "2017-04-26", "2017-04-28", "2017-04-29"]
    rows = [tuple(["01/01/2017 1:00:00 AM"] + ["x"] * 8 + [d]) for d in days]
    spark.createDataFrame(rows, ",".join(f"{c} string" for c in PLAY_LOG_COLUMNS)).write.parquet(str(tmp_path / "play_events.parquet"))
    got = closest_partition(spark, str(tmp_path), "2017-04-27", "2017-04-27").first()
    assert (str(got.before), str(got.after), str(got.closest)) == ("2017-04-26", "2017-04-28", "2017-04-26")


def test_mahalanobis_against_numpy(spark, small):
    from vireo.plans.serving import mahalanobis_outlier_scores, request_instances

    scores = {(r.puid, r.ts, r.row_idx): r.outlier_score for r in mahalanobis_outlier_scores(spark, small).collect()}
    inst = [r for r in request_instances(spark, small).dropDuplicates().collect() if len(r.features) == 4 and all(v is not None for v in r.features)]
    dep = "ranker"
    xs = np.array([r.features for r in inst if r.deployment == dep])
    mu = xs.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xs.T, bias=True))
    top = np.argsort(vals)[::-1][:3]
    for r in [r for r in inst if r.deployment == dep][:50]:
        p = (np.array(r.features) - mu) @ vecs[:, top]
        assert scores[(r.puid, r.ts, r.row_idx)] == pytest.approx(float(np.sum(p**2 / vals[top])), rel=1e-6)


def test_routing_shares(spark, small):
    from vireo.plans.serving import ab_route_assignment, epsilon_greedy_routing

    ab = ab_route_assignment(spark, small)
    share = ab.agg(F.avg(F.when(F.col("branch") == 0, 1.0).otherwise(0.0))).first()[0]
    assert abs(share - 0.5) <= 0.1
    eg = epsilon_greedy_routing(spark, small)
    best_share = eg.agg(F.avg(F.when(~F.col("explored"), 1.0).otherwise(0.0))).first()[0]
    assert best_share > 0.5
