"""Removal of repeated stretches against a plain search, on made-up texts."""

from __future__ import annotations

import random

import pytest

from vireo.llm import repeats
from vireo.llm.repeats import remove_repeats


def plain(texts: list[bytes], length: int) -> list[tuple[bytes, int, int, int]]:
    """Per text, in order: the bytes kept, and numbers of bytes, removed bytes and removed stretches."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(text[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(text, gone) if not g), len(text), sum(gone), spans))
    return out


def made_up(rng: random.Random, n: int) -> list[str]:
    """Texts with shared passages, repeated letters, copies, and letters of several bytes."""
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(30, 400))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([rng.choice(passages), "".join(rng.choice("abcdefgh ñ") for _ in range(rng.randint(0, 300))), rng.choice("xy") * rng.randint(0, 250)])]
        parts += [rng.choice(passages)[rng.randint(0, 60) :] for _ in range(rng.randint(0, 3))]
        texts.append("".join(parts))
    return texts + texts[: n // 10]


@pytest.mark.parametrize("length, parts, frequent", [(100, 1 << 25, 8), (100, 20_000, 2), (24, 20_000, 4)])
def test_equals_plain_search(spark, monkeypatch, length, parts, frequent):
    monkeypatch.setattr(repeats, "PART_BYTES", parts)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    texts = made_up(random.Random(length + parts), 250)
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i - 5, t) for i, t in rows], "doc_id long, text string").repartition(6)
    found = [tuple(r)[1:] for r in sorted(remove_repeats(docs, length).collect())]
    assert [(bytes(k), *rest) for k, *rest in found] == plain([t.encode() for t in texts], length)


def test_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    long = " ".join(str(i * i) for i in range(200_000))
    rows = [(1, passage), (1, passage), (2, None), (3, ""), (4, "short"), (4, None), (5, "b" * 100), (None, passage), (None, "b" * 101), (6, long), (7, long + "x")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, _doc string")
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect())
    n = len(passage)
    assert found == [
        (False, 1, n, 0, 0), (False, 1, n, n, 1), (False, 2, 0, 0, 0), (False, 3, 0, 0, 0), (False, 4, 0, 0, 0), (False, 4, 5, 0, 0),
        (False, 5, 100, 0, 0), (False, 6, len(long), 0, 0), (False, 7, len(long) + 1, len(long), 1), (True, 0, 101, 101, 1), (True, 0, n, n, 1),
    ]
    assert remove_repeats(docs.limit(0)).count() == 0
