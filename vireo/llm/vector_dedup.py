"""Near-duplicate embeddings: binary codes by iterative quantisation, checked by cosine.

A rotation is learned that brings the sampled vectors close to the corners of a cube; the
signs of a rotated vector are its code.  Codes are cut into short pieces, one hash table
for each, and vectors that share a piece are compared by the cosine of the originals.
Several rotations, learned from different starts, give near vectors more tables to meet in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.llm.blocks import Pair, compare_shared, roots
from vireo.llm.components import connected_components
from vireo.llm.vectors import finite, sample_matrix, stack
from vireo.sources.workspace import materialize

MIN_COSINE = 0.98
# Bits of code that two vectors must share in one of the tables to be compared.
PIECE_BITS = 16
TABLES = 12
ROUNDS = 30


@dataclass
class Quantizer:
    centre: np.ndarray
    rotations: np.ndarray
    piece_bits: int

    def pieces(self, unit: np.ndarray) -> np.ndarray:
        """One integer per table for each row of unit vectors."""
        bits = (unit - self.centre) @ self.rotations > 0
        bits = bits.reshape(len(unit), -1, self.piece_bits)
        return (bits @ (1 << np.arange(self.piece_bits))).astype(np.int64)


def fit_quantizer(sample: np.ndarray, tables: int = TABLES, piece_bits: int = PIECE_BITS, seed: int = 5) -> Quantizer:
    """Iterative quantisation: alternate between the nearest corners and the rotation onto them."""
    norms = np.linalg.norm(sample, axis=1)
    unit = sample[norms > 0] / norms[norms > 0, None]
    centre = unit.mean(0)
    width = unit.shape[1]
    piece_bits = min(piece_bits, width)
    usable = width // piece_bits * piece_bits
    axes = np.linalg.svd(unit - centre, full_matrices=False)[2] if len(unit) > width else np.eye(width)
    rng, rotations = np.random.default_rng(seed), []
    for _ in range(-(-tables * piece_bits // usable)):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        projected = (unit - centre) @ axes.T
        for _ in range(ROUNDS):
            u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (u @ v).T
        rotations.append((axes.T @ turn)[:, rng.permutation(width)[:usable]])
    return Quantizer(centre, np.hstack(rotations)[:, : tables * piece_bits], piece_bits)


def _record(width: int, tables: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("weight", "<i8"), ("pieces", "<u4", (tables,)), ("vector", "<f4", (width,))])


def _entries(batches: Iterator[pd.DataFrame], quantizer: Quantizer, tables: int) -> Iterator[pd.DataFrame]:
    width = len(quantizer.centre)
    for batch in batches:
        vectors = stack(batch["embedding"], width)
        pieces = quantizer.pieces(vectors / np.linalg.norm(vectors, axis=1)[:, None])
        rows = np.zeros(len(batch), _record(width, tables))
        rows["id"], rows["weight"], rows["pieces"], rows["vector"] = batch["id"], batch["weight"], pieces, vectors
        data = [r.tobytes() for r in rows]
        for t in range(tables):
            key = (batch["label"].to_numpy(np.int64) * tables + t) * (1 << quantizer.piece_bits) + pieces[:, t]
            yield pd.DataFrame({"key": key, "data": data})


def _compare(pairs: list[Pair], quantizer: Quantizer, tables: int, min_cosine: float) -> pd.DataFrame:
    """Per vector with near ones in a block: how many they are, and the smallest id they connect it with."""
    kind = _record(len(quantizer.centre), tables)
    found = [pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)]

    def read(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(data, kind)
        vectors = rows["vector"].astype(np.float64)
        return rows, vectors / np.linalg.norm(vectors, axis=1)[:, None]

    for key, a, b in pairs:
        table = (key >> quantizer.piece_bits) % tables
        left, x = read(a)
        right, y = (left, x) if b is None else read(b)
        near = x @ y.T >= min_cosine
        i, j = np.nonzero(np.triu(near, 1) if b is None else near)
        # A pair counts in the first table where it meets.
        met = (left["pieces"][i, :table] == right["pieces"][j, :table]).any(1)
        i, j = i[~met], j[~met]
        if len(i):
            ids, at = np.unique(np.concatenate([left["id"][i], right["id"][j]]), return_inverse=True)
            links = np.bincount(at, np.concatenate([right["weight"][j], left["weight"][i]]), len(ids)).astype(np.int64)
            found.append(pd.DataFrame({"id": ids, "links": links, "root": ids[roots(len(ids), *np.split(at, 2))]}))
    return pd.concat(found, ignore_index=True)


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, piece_bits: int = PIECE_BITS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Rows link when their integer labels are equal and their cosine is at least
    ``min_cosine``.  Identical vectors are compared once for all their rows.  Vectors
    that are null, zero, hold a null or non-finite component or have another length
    than most link with nothing, nor do rows with a null label or id.
    """
    vectors = materialize(vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")), "vectors")
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    sample = sample_matrix(usable)
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    quantizer = fit_quantizer(sample, tables, piece_bits)
    usable = usable.where(F.size("embedding") == sample.shape[1])
    classes = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")), "classes")
    entries = classes.mapInPandas(lambda b: _entries(b, quantizer, tables), "key long, data binary")
    compared = compare_shared(entries, lambda pairs: _compare(pairs, quantizer, tables, min_cosine), "id long, links long, root long")
    found = materialize(compared, "vector-links")
    groups = connected_components(found.select("id", "root")).toDF("id", "component_id")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    named = classes.join(links, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    rest = vectors.join(named, ["label", "embedding"], "left")
    # A null id is in no class, whatever its vector.
    own = F.col("vec_id").isNotNull()
    return rest.select(
        "vec_id", F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"), F.when(own, F.coalesce("component_id", "vec_id")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
