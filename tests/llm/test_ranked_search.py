"""Ranked search against scores computed one by one, on made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from vireo.llm import ranked_search
from vireo.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]


def plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(i, words(t)) for i, t in docs]
    held = [(i, w) for i, w in held if w]
    n, total = len(held), sum(len(w) for _, w in held)
    out = []
    for item in sorted({q for q, _ in queries}):
        best = {}
        for text in {t for q, t in queries if q == item}:
            for doc, w in held:
                m, score = 25 + 75 * len(w) * n // total, 0
                for term in words(text):
                    df = sum(term in x for _, x in held)
                    tf = w.count(term)
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
                if score and doc is not None:
                    best[doc] = max(score, best.get(doc, 0))
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(item, rank, doc, score) for rank, (doc, score) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("block, chunk, query_bytes", [(32, 6_000_000, 1 << 18), (2, 700, 150)])
def test_equals_plain_scores(spark, monkeypatch, block, chunk, query_bytes):
    for name, value in (("BLOCK_DOCS", block), ("CHUNK_CELLS", chunk), ("QUERY_BYTES", query_bytes), ("SEED_DOCS", 20)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(block)
    vocabulary = ["".join(rng.choice("abcdeÉñ9") for _ in range(rng.randint(1, 4))) for _ in range(60)]

    def text(n: int) -> str:
        return "".join(rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=n))

    docs = [(i, text(rng.randint(0, 40))) for i in range(120)]
    docs += [(200, docs[3][1]), (3, docs[3][1]), (4, text(9)), (None, text(20)), (201, None), (202, ""), (203, "?!"), (204, text(5_000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(8)] + [(20, None), (21, ""), (22, "zzz"), (0, text(3))]
    queries.append(queries[1])
    found = search(
        spark.createDataFrame([(*r, "mine") for r in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(*r, "mine") for r in queries], "item_id long, text string, rank string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, [q for q in queries if q[1] is not None], 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
    assert search(docs, items).count() == 1
