"""Operators on documents, against plain versions on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vireo.llm import mixing, packing, quality, sharding, simhash
from vireo.llm.blocks import compare_shared
from vireo.llm.language import fit_languages, identify_languages
from vireo.llm.queries import document_languages, document_quality, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
# Invented vocabularies, so that languages differ but hold no real text.
WORDS = {"xa": "bado kelu mira tosa venu", "yb": "grask thorm welkt strupf knorz", "zc": "oea ieu aeio uoa eai"}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "s", "n,"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with near and exact copies, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 120)), lang, f"s{i % 4}") for i in range(240) for lang in [rng.choice(list(WORDS))]]
    long = sentence(rng, "xa", 300)
    rows += [(300 + i, long if i < 5 else long + f" end{i}", "xa", "s0") for i in range(12)]
    rows += [(400, None, "xa", "s1"), (401, "", None, None), (402, " \n\t", "yb", None), (403, "!!! 123", "zc", "s2")]
    rows += [(404, sentence(rng, "yb", 30_000), "yb", "s3"), (None, "bado kelu", "xa", "s1"), (None, None, None, None)]
    rows += [rows[0], rows[0]]
    return spark.createDataFrame([(*r, len(r[1] or ""), "mine") for r in rows], SCHEMA).cache()


def test_languages(docs):
    models = fit_languages(docs)
    assert models.languages == ["xa", "yb", "zc"]
    found = identify_languages(docs, models)
    rows = found.collect()
    assert len(rows) == docs.count() and set(docs.columns) < set(found.columns)
    for r in rows:
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.language, r.confidence, r.rejected) == ("und", 0.0, True)
        else:
            assert r.language == r.lang and 0 <= r.confidence <= 1 and not r.rejected
    foreign = docs.sparkSession.createDataFrame([(1, "Съешь же ещё этих мягких французских булок да выпей чаю")], "doc_id long, text string")
    assert identify_languages(foreign, models).first().rejected


def test_large_script_leaves_rejection_on(docs):
    rng = random.Random(3)
    # Made-up languages: one with 3,000 letters to learn, and one that is never learned.
    large = [(1000 + i, "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(300)), "wd") for i in range(100)]
    unknown = [(i, " ".join(rng.choice(["timuk", "leram", "sodik", "nuvat", "kibor", "dalet"]) for _ in range(60))) for i in range(50)]
    spark = docs.sparkSession
    known = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(large, "doc_id long, text string, lang string"))
    for table in (known, known.where("lang IN ('xa', 'wd')")):
        models = fit_languages(table)
        assert identify_languages(spark.createDataFrame(unknown, "doc_id long, text string"), models).where("NOT rejected").count() == 0
        assert identify_languages(table, models).where("rejected AND n_letters > 0").count() == 0


def test_language_probabilities_add_up(docs):
    models = fit_languages(docs)
    letters = {ord(c) for text in WORDS.values() for c in text} | {ord(c) for c in "sn "}
    context = np.array([ord(c) for c in " ba"], np.uint32)
    total = sum(np.exp(-models.cross_entropy(np.append(context, np.uint32(c)))) for c in letters)
    assert np.allclose(total, 1, atol=0.05)


def test_held_out_languages_and_quality(spark, small):
    truth = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "lang")
    named = document_languages(spark, small).where("held_out").join(truth, "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(os.path.join(small, "labels.parquet"))
    scored = document_quality(spark, small).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert min(r[1] for r in right) > 0.85


def test_quality_of_odd_rows(docs):
    spark = docs.sparkSession
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(200)] + [(1, 0, None), (5, None, 1), (7, 9, 1)], "doc_id long, quality int, toxic int")
    noisy = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.regexp_replace("text", " ", " ### ")).otherwise(F.col("text")))
    scored = quality.score_quality(noisy, quality.fit_quality(noisy, labels))
    assert scored.count() == docs.count()
    assert scored.where("quality_score NOT BETWEEN 0 AND 1 OR quality_score IS NULL").count() == 0
    wrong = scored.where("doc_id < 240 AND n_chars > 50 AND good != (doc_id % 4 != 0)").count()
    assert wrong <= 5
    assert quality.fit_quality(noisy, labels.where("quality = 1")) is None
    assert quality.score_quality(docs, None).agg(F.max("quality_score")).first()[0] == 0.5


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs):
    short = docs.where("doc_id <> 404 OR doc_id IS NULL")
    rows = short.select("doc_id", "text").collect()
    prints = {r.text: plain_fingerprint(r.text) for r in rows}
    group = {p: p for p in prints.values()}
    for _ in group:
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 4) for p in group}
    least = {}
    for r in rows:
        if r.doc_id is not None:
            key = group[prints[r.text]]
            least[key] = min(least.get(key, r.doc_id), r.doc_id)
    expected = collections.Counter((r.doc_id, f"{prints[r.text]:016x}", least.get(group[prints[r.text]])) for r in rows)
    assert collections.Counter(map(tuple, simhash.simhash_groups(short).collect())) == expected


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_every_pair_of_a_key_meets_once(spark, size):
    sizes = {1: 1, 2: 2, 3: 5, 4: 11, 5: 1}
    rows = spark.createDataFrame([(k, bytes([i])) for k, n in sizes.items() for i in range(n)], "key long, data binary")

    def pairs(blocks):
        found = [(k, *sorted((x, y))) for k, a, b in blocks for i, x in enumerate(a) for y in (a[i + 1 :] if b is None else b)]
        return pd.DataFrame(found, columns=["k", "x", "y"])

    got = collections.Counter(map(tuple, compare_shared(rows, pairs, "k long, x int, y int", size).collect()))
    assert got == collections.Counter((k, x, y) for k, n in sizes.items() for y in range(n) for x in range(y))


def test_mix_meets_targets(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1), 1.5, 2)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    assert all(r.size == len((r.text or "").split()) and r.taken <= 2 * r.size for r in rows)
    weights = dict(zip(["s0", "s1", "s2", "s3", None], (5, 2, 1, 5, 2)))
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    level, wanted = 0.0, 1.5 * sum(sizes.values())
    for _ in range(20):
        full = {s for s in sizes if 2 * sizes[s] < weights[s] * level}
        level = (wanted - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
    for s in sizes:
        assert target[s] == pytest.approx(min(2 * sizes[s], weights[s] * level))
        assert abs(taken[s] - target[s]) <= 5
    repeated = mixing.repeat_documents(mixed).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).collect()
    assert {r[0]: r[1] for r in repeated} == {s: n for s, n in taken.items() if n}


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("id div 64 AS x", "id div 8 % 8 AS y", "id % 8 AS z")
    rows = sharding.with_curve(cells, [F.col(c) for c in "xyz"], bits=3).orderBy("_curve").collect()
    assert [r._curve for r in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(r[:3], s[:3])) == 1 for r, s in zip(rows, rows[1:]))


def test_shards_are_even_and_narrow(docs, tmp_path):
    placed = sharding.hilbert_shards(docs.withColumn("slot", F.lit("clash")), ["source", "lang", "n_chars"], 7)
    slots = collections.defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    kinds = placed.groupBy("shard").agg(F.countDistinct("source", "lang").alias("n")).agg(F.avg("n")).first()[0]
    assert kinds < 9  # of 12, which every shard of a random deal would hold
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == docs.count()


def test_packing_keeps_every_token(docs):
    spark = docs.sparkSession
    odd = ["It's DON'T, e.g. 'quoted'. x.'s", "ÉTÉ n°5.!? ...", "a\u00a0b\u2003c\x1cd", "tab\tnew\nline!!", "İstanbul ΣΑΣ e\u0301."]
    # Made-up texts that hold special tokens, or nearly so.
    odd += ["One text.<|endoftext|>Another <|startoftext|> one<|endoftext|>.", "No TOKEN: <|ENDOFTEXT|> <|endoftext |>"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct().union(more)
    pieces = packing.pack_pieces(packing.token_pieces(texts, tokenizer_path(), capacity=256), capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    by_doc = dict(tuple(pieces.sort_values("start").groupby("doc_id")))
    for doc_id, text in texts.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.concatenate(by_doc[doc_id]["ids"].tolist()).tolist() == ids
        assert set(by_doc[doc_id]["doc_tokens"]) == {len(ids)}
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert windows["length"].sum().max() <= 256
    assert all((w["offset"] == w["length"].cumsum() - w["length"]).all() for _, w in windows)
    assert pieces["length"].sum() / len(windows) / 256 > 0.95


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")
    assert identify_languages(none, fit_languages(none)).count() == 0
    assert identify_languages(docs, fit_languages(none)).where("language <> 'und'").count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert mixing.repeat_documents(mixing.mix_sources(none, (5, 2, 1), 1.5, 2)).count() == 0
    assert sharding.hilbert_shards(none, ["source", "n_chars"], 3).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, tokenizer_path())).count() == 0
