"""The whole corpus pipeline, and what each stage keeps."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).cache()
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert 0.95 * kept[0] <= kept[1] <= kept[0] and 0.7 * kept[1] <= kept[2] < kept[1] and 0 < kept[3] < kept[2] <= 2 * kept[4]
    windows = corpus_pipeline.run(spark, tiny).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert windows.agg(F.max("n")).first()[0] <= 4096


def test_one_of_each_group_stays(spark):
    text = "one made up sentence that some of these documents have in common"
    rows = [(3, text), (2, text), (2, text), (None, text), (5, "a wholly different text about nothing at all"), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, None, None, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(str(r.doc_id) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == ["2", "5", "None"]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["a made up text on ships that sail from port to port", "quite another one about bread and how long it has to bake"]
    more = ["some third invented lines that tell of snow in early spring", "words for a fourth text where nobody says anything of note"]
    rows = [(None, t) for t in texts * 2] + [(7, t) for t in more * 2]
    docs = spark.createDataFrame([(*r, None, None, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(t, None) for t in texts] + [(t, 7) for t in more])
