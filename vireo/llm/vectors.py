"""Which embedding rows can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.llm.sampling import sample_per_class

SAMPLE_VECTORS = 20_000


def finite(vector: str) -> Column:
    """True for a vector that has components, all of them numbers."""
    number = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & number, F.lit(False))


def sample_matrix(vectors: DataFrame, limit: int = SAMPLE_VECTORS) -> np.ndarray:
    """About ``limit`` rows of ``vec_id`` and ``embedding``, of the commonest length, as a matrix."""
    rows = sample_per_class(vectors.select("vec_id", "embedding", F.size("embedding").alias("n")).withColumn("all", F.lit(1)), "vec_id", "all", limit)
    found = rows.select("embedding").toPandas()["embedding"]
    if found.empty:
        return np.zeros((0, 0))
    lengths = found.map(len)
    return np.stack(found[lengths == lengths.mode()[0]].to_numpy()).astype(float)


def stack(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, width))
