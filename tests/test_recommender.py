"""Recommender jobs against their reference SQL, plus laws and small hand-made cases."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from vireo.plans import recommender

EXACT = [
    "valid_plays", "impression_labels", "item_popularity_share", "user_hour_seeds", "tag_vocabulary",
    "item_tag_vectors", "item_id_encoding", "user_history_features", "training_samples",
    "related_items", "recommendation_candidates", "scoring_samples", "load_play_events", "load_video_catalog",
]


def test_seed_limit_is_applied(spark, small):
    seeds = recommender.user_hour_seeds(spark, small, k=2)
    assert seeds.agg(F.max("rank")).first()[0] <= 2
    per_group = seeds.groupBy("hid", "hour", "videotype").count().agg(F.max("count")).first()[0]
    assert per_group <= 2


def test_id_encoding_laws(spark, small):
    enc = recommender.item_id_encoding(spark, small)
    one = enc.filter("encodingtype = 1")
    n = one.count()
    assert one.agg(F.min("encodingid"), F.max("encodingid")).first() == (1, n)
    two = enc.filter("encodingtype = 2").withColumnRenamed("encodingid", "id2").join(one, "vid")
    assert two.filter(F.col("id2") - F.col("encodingid") != n).count() == 0


def test_related_items_read_deeper_lists(spark, small):
    """Short first lists force most items to go on; the result stays the same."""
    every = {tuple(r) for r in recommender.related_items(spark, small, k=10).collect()}
    assert every and {tuple(r) for r in recommender.related_items(spark, small, k=10, depth=3).collect()} == every


def test_related_items_write_one_row_per_item(spark, small, monkeypatch):
    """What is written before the neighbours grows with the items, not with their tokens."""
    written, materialize = {}, recommender.materialize

    def counted(df, name="stage"):
        out = materialize(df, name)
        written[name] = max(written.get(name, 0), out.count())
        return out

    monkeypatch.setattr(recommender, "materialize", counted)
    recommender.related_items(spark, small, k=10)
    items = recommender.item_tag_vectors(spark, small).select("videotype", "vid").distinct().count()
    assert written.pop("neighbours") <= 10 * items and max(written.values()) <= items


def test_sample_lines_are_stored_once(spark, small, tmp_path, monkeypatch):
    """Lines repeat a user's history for every item, so only the text outputs hold them."""
    stored, materialize = [], recommender.materialize
    monkeypatch.setattr(recommender, "materialize", lambda df, name="stage": stored.append(df.columns) or materialize(df, name))
    lines = recommender.training_samples(spark, small, str(tmp_path / "train"))
    scoring = recommender.scoring_samples(spark, small, str(tmp_path / "score"))
    assert stored and not any("line" in columns for columns in stored)
    for split, _, _ in recommender.SPLITS:
        expected = sorted(r.line for r in lines.filter(F.col("split") == split).select("line").collect())
        assert sorted(r.value for r in spark.read.text(str(tmp_path / "train" / split)).collect()) == expected
    assert spark.read.text(str(tmp_path / "score")).count() == scoring.count()


def test_lists_of_seeds_are_merged_once():
    # Made-up seeds: two users share the list of item a; b is a seeded movie, and d has no list.
    seeds = pd.DataFrame([("u", 1, "a", "tv"), ("u", 1, "b", "movie"), ("v", 2, "a", "tv"), ("w", 3, "d", "tv")], columns=["hid", "hour", "vid", "videotype"])
    lists = pd.DataFrame({"seed": ["a", "b"], "vids": [["b", "c", "e"], ["c", "f"]], "scores": [[0.9, 0.5, 0.5], [0.7, 0.5]]})
    found = recommender._merge_lists(seeds, lists, 2)
    assert [*found.itertuples(index=False, name=None)] == [("u", 1, "c", 0.7, 1), ("u", 1, "e", 0.5, 2), ("v", 2, "b", 0.9, 1), ("v", 2, "c", 0.5, 2)]


def test_lists_are_judged_where_they_are_merged(spark, tiny, monkeypatch):
    """Recommended pairs, by far the most rows of a backtest, are counted in their task; a user's rows stay together."""
    # Made-up seeds and later plays (no hour): u is recommended c twice, w has no list, and x no later plays.
    seeds = [("u", 1, "a", "tv"), ("u", 2, "b", "tv"), ("v", 2, "a", "tv"), ("w", 3, "d", "tv"), ("x", 1, "a", "tv")]
    later = [("u", None, "c", None), ("u", None, "z", None), ("v", None, "f", None), ("w", None, "c", None), ("y", None, "c", None)]
    columns = ["hid", "hour", "vid", "videotype"]
    rows = pa.Table.from_pylist([dict(zip(columns, r)) for r in seeds + later])
    lists = pa.table({"seed": ["a", "b"], "vids": [["e", "c"], ["c", "f"]], "scores": [[0.9, 0.5], [0.7, 0.5]]})
    for size in (1, 2, 100):
        monkeypatch.setattr(recommender, "SEEDS_PER_GROUP", size)
        counts = recommender._judge_lists(rows, lists, (1, 2)).to_pandas().sum().to_dict()
        assert counts == {"users": 2, "relevant": 3, "recommended_1": 3, "hits_1": 1, "users_hit_1": 1, "recommended_2": 5, "hits_2": 1, "users_hit_2": 1}
    assert recommender._judge_lists(rows, lists.slice(0, 0), (1, 2)).to_pandas().sum().sum() == 0

    seen, candidates = [], recommender.recommendation_candidates
    monkeypatch.setattr(recommender, "recommendation_candidates", lambda *a, **k: seen.append(candidates(*a, **k)) or seen[-1])
    recommender.recommendation_backtest(spark, tiny)
    assert len(seen) == 1 and not {"hid", "vid"} & set(seen[0].columns)


def test_catalog_tokens_and_nulls(spark):
    # Made-up catalog lines for the test: padding, missing markers, empty tokens.
    from vireo.sources.catalog import CATALOG_COLUMNS, typed_catalog

    base = {c: "NULL" for c in CATALOG_COLUMNS}
    rows = [
        dict(base, vid=" 7 ", videotype="movie", vname=" Name ", category="a||b | c", taginfo="NULL", issueyear="2017", score="8.5"),
        dict(base, vid="8", videotype="tv", vname="x", category=None, taginfo="t1,t2 t1", issueyear="20x7", score="bad"),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in rows], ",".join(f"{c} string" for c in CATALOG_COLUMNS))
    out = {r.vid: r for r in typed_catalog(df).collect()}
    assert out["7"].vname == "Name" and out["7"].issueyear == 2017 and out["7"].score == 8.5
    assert out["7"].category_tokens == ["a", "b", "c"] and out["7"].tag_tokens == []
    assert out["8"].category_tokens == [] and out["8"].tag_tokens == ["t1", "t2", "t1"]
    assert out["8"].issueyear is None and out["8"].score is None


def test_batch_job_finds_candidates_once(spark, tiny, tmp_path, monkeypatch):
    calls, candidates = [], recommender.recommendation_candidates
    monkeypatch.setattr(recommender, "recommendation_candidates", lambda *a, **k: calls.append(1) or candidates(*a, **k))
    rows = {r.output: r.rows for r in recommender.recommender_batch_job(spark, tiny, str(tmp_path)).collect()}
    stored = spark.read.parquet(str(tmp_path / "candidates"))
    assert len(calls) == 1 and rows["scoring"] == stored.select("hid", "vid").distinct().count() > 0
