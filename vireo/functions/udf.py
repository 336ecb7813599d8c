"""User code on Spark: models, transformers, routers, combiners and detectors applied in batches.

User steps receive NumPy batches through Arrow (``predict_batch_udf`` /
``mapInPandas``); rows never go through Python one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def model_udf(make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]], n_features: int, batch_size: int = 1024):
    """A batch-prediction UDF: ``make_predict`` builds the model once per Python worker and
    returns ``predict(X) -> y`` for an (n, n_features) batch."""
    return predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[n_features]])


def score_batches(df: DataFrame, features: str, make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]],
                  n_features: int, out: str = "prediction") -> DataFrame:
    """Append a user model's prediction for every row (Arrow batches)."""
    udf = model_udf(make_predict, n_features)
    return df.withColumn(out, udf(F.col(features)))


def detect_batches(df: DataFrame, features: str, score: Callable[[np.ndarray], np.ndarray], out: str = "outlierScore") -> DataFrame:
    """Add a detector's score and pass every row through (``mapInPandas``)."""
    schema = df.schema.add(out, DoubleType())

    def run(batches):
        for pdf in batches:
            x = np.stack(pdf[features].to_numpy()) if len(pdf) else np.zeros((0, 0))
            pdf[out] = score(x) if len(pdf) else pd.Series(dtype=float)
            yield pdf

    return df.mapInPandas(run, schema)


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
