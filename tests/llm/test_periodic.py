"""Runs of periodic words against a plain search, on made-up documents."""

from __future__ import annotations

import random

import numpy as np

from vireo.llm.periodic import find_runs, word_runs


def plain(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Every stretch with a period that it cannot keep beyond its ends: start, length, period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        begin = None
        for i, equal in enumerate(same):
            if equal and begin is None:
                begin = i
            elif not equal and begin is not None:
                if i - begin + q >= max(least, 2 * q):
                    found.setdefault((begin, i + q), q)
                begin = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(rng.randint(0, 90))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
    return words


def test_find_runs_equals_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        docs = [made_up(rng) for _ in range(rng.randint(1, 5))]
        docs.append(docs[0] + docs[-1])
        found = find_runs(np.array([w for d in docs for w in d], np.int32), np.cumsum([0, *map(len, docs)]))
        for i, words in enumerate(docs):
            assert [(s, e - s, q) for d, s, e, q in found.tolist() if d == i] == plain(words)


def test_word_runs_of_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "a b " * 6, " a  b\n" * 6 + "c", "x" * 100_000, "w " * 50_000]
    texts += [" ".join(map(str, made_up(rng))) for _ in range(60)]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(4, texts[4], "mine"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = word_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r.text or "").split()
        if len(words) > 1000:
            assert [tuple(x) for x in r.runs] == [(0, len(words), 1)] and r.collapsed == "w"
            continue
        runs = plain(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert word_runs(docs.limit(0)).count() == 0
