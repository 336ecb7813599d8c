"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``max_bits`` differing bits agree up to one bit in at least one
of ``max_bits // 2 + 1`` segments.  Each fingerprint is therefore indexed under every
segment with every single bit left out; equal index entries are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.blocks import Pair, compare_shared, roots
from vireo.llm.components import connected_components
from vireo.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BITS = 64
# Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in more than half of the shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, as even as possible."""
    cuts = np.linspace(0, BITS, max_bits // 2 + 2).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(cuts, cuts[1:])]


def _index(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        data = prints.astype("<u8").tobytes()
        data = pa.array([data[i : i + 8] for i in range(0, len(data), 8)], pa.binary())
        for first, width in segments(max_bits):
            part = prints >> np.uint64(first) & np.uint64((1 << width) - 1)
            for bit in range(width):
                key = index_key(part & ~np.uint64(1 << bit), first + bit)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), data], names=["key", "data"])


def index_key(part: np.ndarray, variant: int) -> np.ndarray:
    """The segment's value and the number of its left-out bit in one integer."""
    return part * np.uint64(BITS) + np.uint64(variant)


def _compare(pairs: list[Pair], max_bits: int) -> pd.DataFrame:
    """A link from each fingerprint to the smallest one that near ones connect it with."""
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for _, a, b in pairs:
        a = np.frombuffer(a, "<u8")
        b = a if b is None else np.frombuffer(b, "<u8")
        i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= max_bits)
        linked = a[i] != b[j]
        left.append(a[i[linked]])
        right.append(b[j[linked]])
    prints, at = np.unique(np.concatenate(left + right), return_inverse=True)
    root = roots(len(prints), *np.split(at, 2))
    linked = root != np.arange(len(prints))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``id`` and ``component`` of all fingerprints that chains of near ones connect.

    ``prints`` has one column of distinct fingerprints (long).  No link is lost, however
    many fingerprints share an index entry.
    """
    entries = prints.mapInArrow(lambda b: _index(b, max_bits), "key long, data binary")
    return connected_components(compare_shared(entries, lambda pairs: _compare(pairs, max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the
    component's id is the smallest id that links lead to.  A null or empty text has the
    fingerprint zero and links like any other; a null id is never the smallest, and a
    component of null ids alone has a null id.  Repeated rows stay.
    """
    mark = F.pandas_udf(lambda s: pd.Series(np.array([fingerprint(t, shingle_words) for t in s], np.uint64).view(np.int64)), "long")
    marked = materialize(docs.select("doc_id", mark("text").alias("print")), "fingerprints")
    prints = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    linked = link_fingerprints(prints.select("print"), max_bits).toDF("print", "root")
    rooted = prints.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return marked.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
