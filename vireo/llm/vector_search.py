"""Exact search for the highest inner products.

Candidates are read from the longest vector to the shortest.  A query is finished with a
block when even its longest vector cannot beat the query's worst hit so far.  Otherwise
the leading components along the data's principal axes are multiplied first; by the
Cauchy-Schwarz inequality the rest adds at most the product of the remaining lengths, and
only candidates that can still enter the result are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.vectors import finite, sample_matrix, stack
from vireo.sources.workspace import materialize

STEP = 256
BLOCK = 2048
# Blocks that one task searches; they are spread so that each task starts with long vectors.
BLOCKS_PER_TASK = 16
QUERIES_PER_TASK = 512
# Queries that are pruned together.
TOGETHER = 32


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at : at + BLOCK]
            yield pd.DataFrame({"longest": [part["length"].max()], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "rows": [stack(part["steps"], 0).astype("<f8").tobytes()]})


def _search(queries: pd.DataFrame, blocks: pd.DataFrame, k: int, axes: np.ndarray) -> pd.DataFrame:
    ids, wanted = queries["vec_id"].to_numpy(), stack(queries["steps"], len(axes))
    scores = np.full((len(ids), k), -np.inf)
    hits = np.full((len(ids), k), -1)
    head = max(1, len(axes) // 2)
    turned = wanted @ axes
    length, rest = np.linalg.norm(wanted, axis=1), np.linalg.norm(turned[:, head:], axis=1)
    for _, block in blocks.sort_values("longest", ascending=False).iterrows():
        names = np.frombuffer(block["ids"], "<i8")
        order = np.argsort(names, kind="stable")
        names, rows = names[order], np.frombuffer(block["rows"], "<f8").reshape(len(names), -1)[order]
        other = rows @ axes
        other_rest = np.linalg.norm(other[:, head:], axis=1)
        # Rounding must never prune a hit.
        slack = 1e-9 * length * block["longest"] + 1e-6
        active = np.flatnonzero(length * block["longest"] + slack >= scores[:, -1])
        for at in range(0, len(active), TOGETHER):
            q = active[at : at + TOGETHER]
            most = turned[q, :head] @ other[:, :head].T + np.outer(rest[q], other_rest) + slack[q, None]
            able = np.flatnonzero((most >= scores[q, -1:]).any(0))
            exact = wanted[q] @ rows[able].T
            exact[ids[q, None] == names[able]] = -np.inf
            both = np.hstack([scores[q], exact])
            named = np.hstack([hits[q], np.broadcast_to(names[able], exact.shape)])
            best = np.lexsort((named, -both))[:, :k]
            scores[q], hits[q] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)
    found = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(ids, found.sum(1)), "vec_id": hits[found], "score": scores[found].astype(np.int64)})


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Components are taken as whole steps of 1/256, rounded down, so scores are exact
    integers (below 2^53).  ``is_query`` is an SQL condition on ``vec_id``; every other
    row is a candidate, and so are the other queries.  Ties go to the smaller id.  Rows
    with a null id, a null vector, a null or non-finite component or another length than
    most take no part.  Rows that repeat an id with another vector all count, and the id keeps its best score.
    """
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite("embedding"))
    usable = materialize(usable.distinct(), "vectors")
    # Enough rows for k ids, should the best of them all be repeated.
    most = usable.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1
    kept = (k - 1) * most + 1
    sample = sample_matrix(usable)
    axes = np.linalg.svd(np.floor(sample * STEP), full_matrices=False)[2].T if len(sample) > sample.shape[1] else np.eye(sample.shape[1])
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEP).cast("double"))
    rows = usable.where(F.size("embedding") == sample.shape[1]).select("vec_id", steps.alias("steps"))
    length = F.sqrt(F.aggregate("steps", F.lit(0.0), lambda s, x: s + x * x))
    ordered = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    blocks = materialize(ordered.mapInPandas(_pack, "longest double, ids binary, rows binary"), "vector-blocks")
    queries = rows.where(is_query)
    tasks = max(1, -(-blocks.count() // BLOCKS_PER_TASK))
    sets = max(1, -(-queries.count() // QUERIES_PER_TASK))
    every_set, every_task = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (sets, tasks))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(sets)).cast("int")).withColumn("task", every_task)
    given = blocks.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int")).withColumn("part", every_set)
    search = lambda q, b: _search(q, b, kept, axes)
    found = asked.groupBy("part", "task").cogroup(given.groupBy("part", "task")).applyInPandas(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
