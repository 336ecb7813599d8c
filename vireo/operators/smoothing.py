"""Exponential smoothing whose work is spread over the length of a series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vireo.functions.time import floor_to
from vireo.operators.relational import null_safe_join
from vireo.sources.workspace import materialize

DAY = 24 * 3600


def exponential_average(points: DataFrame, keys: list[str], alpha: float, block_seconds: int = DAY) -> DataFrame:
    """``alpha * value + (1 - alpha) * previous`` per series in ts order, starting at the first value.

    Every block of time is smoothed by itself, as if the series began there.  What came
    before adds a share that fades with each point, so blocks need only the value that the
    block before ends in; finding those values takes one row per block.

    ``points`` has ``keys``, ``ts`` and a non-null ``value``.  Returns ``keys``, ``ts`` and ``ema``.
    """
    blocks = points.select(*keys, "ts", "value", floor_to("ts", block_seconds).alias("_block"))
    local_schema = StructType([*blocks.select(*keys, "_block", "ts").schema, *[StructType().add(c, DoubleType())[c] for c in ("_own", "_fade", "_first")]])

    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts", ignore_index=True)
        own = rows["value"].ewm(alpha=alpha, adjust=False).mean()
        fade = (1 - alpha) ** np.arange(1.0, len(rows) + 1)
        return rows.drop(columns="value").assign(_own=own, _fade=fade, _first=rows["value"].iloc[0])[local_schema.names]

    local = materialize(blocks.groupBy(*keys, "_block").applyInPandas(smooth, local_schema), "smoothed_blocks")
    ends = local.groupBy(*keys, "_block").agg(F.max(F.struct("ts", "_own", "_fade", "_first")).alias("_e")).select(*keys, "_block", "_e._own", "_e._fade", "_e._first")
    shift_schema = StructType([*ends.select(*keys, "_block").schema, StructType().add("_shift", DoubleType())["_shift"]])

    def carry(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_block", ignore_index=True)
        shifts, last = [], rows["_first"].iloc[0]
        for own, fade, first in zip(rows["_own"], rows["_fade"], rows["_first"]):
            shifts.append(last - first)
            last = own + fade * shifts[-1]
        return rows.assign(_shift=shifts)[shift_schema.names]

    shifts = ends.groupBy(*keys).applyInPandas(carry, shift_schema)
    return null_safe_join(local, shifts, [*keys, "_block"]).select(*keys, "ts", (F.col("_own") + F.col("_fade") * F.col("_shift")).alias("ema"))
