"""Written outputs, late rows of the ingest, the click model's quality and inference graphs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from vireo.plans import alerts, logchecks, metrics, recommender
from vireo.plans.inference import ALL_CHILDREN, Unit, average, score_graph
from vireo.streaming.jobs import ingest_stream


def test_ingest_keeps_late_rows(spark, small, tmp_path):
    rows = spark.read.parquet(os.path.join(small, "pred_responses.parquet"))
    inbox, stored = str(tmp_path / "in"), str(tmp_path / "out")
    half = F.pmod(F.xxhash64("puid"), F.lit(2)) == 0
    late = rows.where(half).withColumn("ts", F.col("ts") - F.expr("INTERVAL 5 DAYS"))
    for part in (rows.where(~half), late, late):
        part.write.mode("append").parquet(inbox)
        ingest_stream(spark.readStream.schema(rows.schema).parquet(inbox), stored, str(tmp_path / "bad"), str(tmp_path / "state"))
    expected = rows.where(~half).union(late).where("puid IS NOT NULL AND ts IS NOT NULL").distinct().count()
    assert spark.read.parquet(stored).count() == expected


@pytest.mark.parametrize("job", [recommender.load_play_events, metrics.metric_series_load, metrics.retention_rollup, logchecks.column_profile, logchecks.hourly_rollup_segments])
def test_rerun_replaces_output(spark, tiny, tmp_path, job):
    first = job(spark, tiny, str(tmp_path / "t")).count()
    assert job(spark, tiny, str(tmp_path / "t")).count() == first > 0


def test_graph_routes_tags_and_inputs(spark):
    first = lambda f: F.element_at(f, 1)
    a = Unit("a", transform_input=lambda f: F.transform(f, lambda x: x * 10), model=first, tags={"t": "a", "x": "a"})
    b = Unit("b", model=first, tags={"t": "b"})
    graph = Unit("r", children=[a, b], combine=average, route=lambda d: F.col("branch"))
    rows = [([2.0], br, {}, {"t": "in"}) for br in (0, 1, ALL_CHILDREN)]
    df = spark.createDataFrame(rows, "features array<double>, branch int, routing map<string,int>, tags map<string,string>")
    got = {r.branch: (r.score, r.tags, r.routing) for r in score_graph(df, graph).collect()}
    assert got == {0: (20.0, {"t": "in", "x": "a"}, {"r": 0}), 1: (2.0, {"t": "in"}, {"r": 1}), -1: (11.0, {"t": "in", "x": "a"}, {"r": -1})}
    with pytest.raises(Exception, match="no branch 7"):
        score_graph(df.withColumn("branch", F.lit(7)), graph).collect()


def test_load_sets_unreadable_times_aside(spark, tiny, tmp_path):
    raw = recommender.read_play_log(spark, tiny).limit(20)
    broken = raw.limit(3).withColumn("servertime", F.lit("13/45/2018 1:00:00 AM"))  # made up for the test
    raw.union(broken).write.parquet(str(tmp_path / "play_events.parquet"))
    loaded = recommender.load_play_events(spark, str(tmp_path), str(tmp_path / "typed"), str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert loaded.count() + aside.count() == 23 and aside.filter("servertime like '13/45%'").count() == 3


def test_alert_run_keeps_its_last_states(spark, tiny, tmp_path):
    history = alerts.alert_state_history_rows(spark, tiny, str(tmp_path / "states"))
    last = {r.rule_id: r.state for r in history.orderBy("tick").collect()}
    assert {r.rule_id: r.state for r in spark.read.parquet(str(tmp_path / "states")).collect()} == last
