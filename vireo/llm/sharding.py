"""Shards along a Hilbert curve through the metadata.

Each metadata dimension is cut at its quantiles; the cells of the grid are visited along a
Hilbert curve, which keeps rows alike in several dimensions close together.  Runs of the
curve become shards of equal row counts, so a filter on any of the dimensions can skip
most shards by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.operators.relational import running_total
from vireo.sources.workspace import materialize

# Each dimension is cut into 2 ** BITS cells.
BITS = 4
# Parts into which the rows of one cell are dealt, so that no task numbers a hot cell alone.
PARTS = 64


def _with_positions(docs: DataFrame, dimensions: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """A number for each dimension that orders its values; a text is placed by the rows with smaller or equal texts."""
    positions = []
    for i, d in enumerate(dimensions):
        if docs.schema[d].dataType.simpleString() == "string":
            counts = docs.where(F.col(d).isNotNull()).groupBy(F.col(d).alias(f"_text{i}")).count()
            placed = running_total(counts, [F.col(f"_text{i}")], f"_position{i}", F.col("count")).drop("count")
            docs = docs.join(placed, F.col(d) == F.col(f"_text{i}"), "left").drop(f"_text{i}")
        else:
            docs = docs.withColumn(f"_position{i}", F.col(d))
        positions.append(F.col(f"_position{i}").cast("double"))
    return docs, positions


def with_curve(rows: DataFrame, cells: Sequence[Column], bits: int = BITS) -> DataFrame:
    """Add ``_curve``, the place on the Hilbert curve of the cell with these ``bits``-bit coordinates."""
    n, levels = len(cells), range(bits - 1, -1, -1)
    steps = ", ".join(f"named_struct('at', {i}, 'low', {(1 << b) - 1}L, 'bit', {1 << b}L)" for b in levels[:-1] for i in range(n))
    # From the coarsest level down, undo the turn of each sub-cube: mirror or swap the lower bits.
    turned = f"""aggregate(array({steps}), _cell, (x, s) -> transform(x, (v, i) -> CASE
        WHEN x[s.at] & s.bit != 0 THEN if(i = 0, v ^ s.low, v)
        WHEN i = 0 OR i = s.at THEN v ^ ((x[0] ^ x[s.at]) & s.low)
        ELSE v END))"""
    gray = "transform(_cell, (v, i) -> aggregate(slice(_cell, 1, i + 1), 0L, (x, y) -> x ^ y))"
    flips = " ^ ".join(f"if(_cell[{n - 1}] & {1 << b} != 0, {(1 << b) - 1}L, 0L)" for b in levels[:-1])
    # Interleave the coordinates' bits, the highest first.
    place = " + ".join(f"((_cell[{i}] ^ _flip) >> {b} & 1L) * {1 << (b * n + n - 1 - i)}L" for b in levels for i in range(n))
    rows = rows.withColumn("_cell", F.array(*cells)).withColumn("_cell", F.expr(turned)).withColumn("_cell", F.expr(gray))
    return rows.withColumn("_flip", F.expr(flips)).withColumn("_curve", F.expr(place)).drop("_cell", "_flip")


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0) to each row.

    Row counts of any two shards differ by one at most, whatever the skew.  Nulls sort
    before all values of their dimension.  Rows of the same cell keep no particular
    order.  Columns of these names are replaced; an empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    cuts = F.array(*[F.lit(i / 2**BITS) for i in range(1, 2**BITS)])
    docs, positions = _with_positions(docs, dimensions)
    bounds = docs.agg(*[F.percentile_approx(p, cuts).alias(str(i)) for i, p in enumerate(positions)]).first()
    cells = []
    for i, position in enumerate(positions):
        passed = [(position > F.lit(b)).cast("long") for b in bounds[i] or []]
        cells.append(F.coalesce(sum(passed, F.lit(0).cast("long")), F.lit(0).cast("long")))
    dealt = materialize(with_curve(docs, cells).withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int")), "curve")
    parts = materialize(dealt.groupBy("_curve", "_part").agg(F.count(F.lit(1)).alias("n")), "curve-parts")
    # At most one row for each cell of the grid, however large the table is.
    along = parts.groupBy("_curve").agg(F.sum("n").alias("n")).select("_curve", (F.sum("n").over(Window.orderBy("_curve")) - F.col("n")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("_curve").orderBy("_part")) - F.col("n")
    offsets = parts.withColumn("inside", inside).join(along, "_curve").select("_curve", "_part", (F.col("before") + F.col("inside")).alias("_offset"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    local = F.row_number().over(Window.partitionBy("_curve", "_part").orderBy("_part")) - 1
    placed = dealt.withColumn("_local", local).join(offsets, ["_curve", "_part"]).withColumn("_at", F.col("_local") + F.col("_offset"))
    placed = placed.withColumn("shard", F.expr(f"int(_at * {shards} div {total or 1})"))
    start = F.expr(f"(shard * bigint({total}) + {shards - 1}) div {shards}")
    return placed.withColumn("slot", F.col("_at") - start).drop("_curve", "_part", "_local", "_offset", "_at", *[f"_position{i}" for i in range(len(dimensions))])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in the order of their slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
