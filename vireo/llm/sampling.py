"""Which documents a model may learn from, and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1
# Resolution of the sampling hash: shares are kept to one part in a million.
STEPS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the ids that no model learns from; false for a null id."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(F.lit(HELD_OUT_FOLD))


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int, seed: int = 17) -> DataFrame:
    """About ``per_class`` rows of each value of ``label`` (all, if there are fewer).

    A row is kept when the hash of its key lies below its class's share, so the
    sample needs no shuffle of the rows, and reruns choose the same ones.  Rows
    with a null key or label are left out.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, n in sorted(sizes.items()):
        share = F.when(F.col(label) == F.lit(value), F.lit(int(STEPS * min(1.0, per_class / n)))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(STEPS)) < share)
