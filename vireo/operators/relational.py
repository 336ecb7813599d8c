"""Relational building blocks: per-group top-k, global ordering without a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.sources.workspace import materialize


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``; ``order`` must end in a unique tie-break.

    ``row_number() <= k`` lets Catalyst insert a partial window-group limit
    before the shuffle, so only k rows per group and partition move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def running_total(df: DataFrame, order: Sequence[Column], out_col: str, amount: Column | None = None) -> DataFrame:
    """Number the rows by ``order`` from 1, or add up ``amount`` along it, this row's included.

    ``order`` must be total.  Rows are sorted in ranges, one per partition, and written once, so that
    retries see the same ranges.  Only the ranges' totals, one row each, are then added up in one place.
    """
    # The identifier holds the partition in its upper bits and the place in it in the lower 33.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = materialize(ranged, "ordered").withColumn("_range", F.shiftright("_at", 33))
    if amount is None:
        local, total = F.expr("(_at & 8589934591L) + 1"), F.count(F.lit(1))
    else:
        rows = rows.withColumn("_amount", amount)
        local, total = F.sum("_amount").over(Window.partitionBy("_range").orderBy("_at")), F.sum("_amount")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(total.alias("_total")).select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    numbered = rows.withColumn(out_col, local).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(out_col, F.col(out_col) + F.col("_before")).drop("_range", "_at", "_before", "_amount")


def dense_index(df: DataFrame, order_col: str, out_col: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` by ascending ``order_col`` (values must be distinct)."""
    numbered = running_total(df, [F.col(order_col)], out_col)
    return numbered.withColumn(out_col, (F.col(out_col) + F.lit(start - 1)).cast("bigint"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; key columns appear once, coalesced.

    Right-side keys are renamed first, so joining two frames derived from the
    same source stays unambiguous.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    keep = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*keep, *rest)


def global_rank(df: DataFrame, keys: Sequence[tuple[Column, bool]], out_col: str) -> DataFrame:
    """1-based position of every row in one global order, without a single-task window.

    ``keys`` are ``(expression, descending)`` pairs forming a total order (end in a unique key).
    """
    named = df.withColumns({f"_k{i}": key for i, (key, _) in enumerate(keys)})
    order = [F.desc(f"_k{i}") if down else F.asc(f"_k{i}") for i, (_, down) in enumerate(keys)]
    return running_total(named, order, out_col).drop(*[f"_k{i}" for i in range(len(keys))])
