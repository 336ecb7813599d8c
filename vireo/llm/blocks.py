"""Rows that share a key, compared in blocks of bounded size.

A join of rows on a shared key makes a row per pair, and a group per key holds a whole
hot key in one place.  Here rows are read in the order of their keys and compared on the
way; only a key with more than ``size`` rows is cut into blocks, whose pairs are then
compared by separate tasks.  What comes out are the comparison's findings alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.sources.workspace import materialize

BLOCK_ROWS = 1024
# A key, the joined data of some of its rows, and that of others, or None to compare the first with one another.
Pair = tuple[int, bytes, bytes | None]
BLOCK_SCHEMA = "_key long, _block int, _rows binary"


class _Runs:
    """Cuts rows that arrive in the order of their keys into blocks."""

    def __init__(self, size: int) -> None:
        self.size, self.keys, self.rows, self.done = size, np.empty(0, np.int64), [], 0

    def add(self, keys: np.ndarray, rows: list[bytes]) -> None:
        self.keys, self.rows = np.concatenate([self.keys, keys]), self.rows + rows

    def take(self, last: bool) -> Iterator[tuple[int, int | None, bytes]]:
        """Key, number and data of each block that is complete; the number is null for a key's only block.

        The last key's rows stay until its end is known, but for those that fill a block.
        """
        keys, rows, size = self.keys, self.rows, self.size
        if not len(keys):
            return
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        kept = len(keys)
        for i in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(keys))).tolist():
            start, end, key = int(starts[i]), int(ends[i]), int(keys[starts[i]])
            done = self.done if start == 0 else 0
            while end - start > size:
                yield key, done, b"".join(rows[start : start + size])
                start, done = start + size, done + 1
            if end == len(keys) and not last:
                kept, self.done = start, done
            elif done or end - start > 1:
                yield key, done if done else None, b"".join(rows[start:end])
        self.keys, self.rows = keys[kept:], rows[kept:]
        if kept == len(keys):
            self.done = 0


def compare_shared(rows: DataFrame, compare: Callable[[list[Pair]], pd.DataFrame], schema: str, size: int = BLOCK_ROWS) -> DataFrame:
    """What ``compare`` finds among the rows of each key; any two rows of a key meet exactly once.

    ``rows`` has ``key`` (long) and ``data`` (binary).  ``compare`` gets pairs of joined
    data and returns a frame of ``schema``.
    """

    def alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = _Runs(size)
        for batch in chain_end(batches):
            if batch is not None:
                runs.add(batch["key"].to_numpy(), batch["data"].tolist())
            blocks = list(runs.take(last=batch is None))
            found = compare([(key, data, None) for key, _, data in blocks])
            yield found.assign(_key=None, _block=None, _rows=None)
            split = pd.DataFrame([b for b in blocks if b[1] is not None], columns=["_key", "_block", "_rows"])
            yield split.reindex(columns=[*found.columns, *split.columns])

    def crossed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield compare(list(batch.itertuples(index=False, name=None)))

    ordered = rows.select("key", "data").repartition("key").sortWithinPartitions("key")
    first = materialize(ordered.mapInPandas(alone, f"{schema}, {BLOCK_SCHEMA}"), "compared")
    blocks = first.where("_rows IS NOT NULL").select("_key", "_block", "_rows")
    pairs = blocks.alias("x").join(blocks.alias("y"), F.expr("x._key = y._key AND x._block < y._block"))
    second = pairs.select("x._key", F.col("x._rows").alias("a"), F.col("y._rows").alias("b")).mapInPandas(crossed, schema)
    return first.where("_rows IS NULL").drop("_key", "_block", "_rows").union(second)


def chain_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches, then None."""
    yield from batches
    yield None


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that the links ``i``-``j`` connect it with."""
    root = np.arange(n)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root
