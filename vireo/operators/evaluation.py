"""Model evaluation as aggregations: exact ROC AUC, log loss and RMSE per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Score range buckets per group for the AUC prefix sums.
AUC_BUCKETS = 1024
# Probability clip of the log loss.
LOGLOSS_EPS = 1e-11


def auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group; equal scores of a positive and a negative count one half.

    Rows are first counted per distinct score (partial aggregation).  The
    prefix count of negatives below each score is computed inside score range
    buckets and shifted by the totals of the lower buckets, so no group is
    ordered in a single task.  Null when a group lacks a class.
    """
    by = list(by)
    d = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = d.groupBy(*by, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_p"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_n"),
    )
    rng = counts.groupBy(*by).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    c = counts.join(rng, by) if by else counts.withColumn("_one", F.lit(1)).join(rng.withColumn("_one", F.lit(1)), "_one")
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("_s") - F.col("_lo")) / width * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1))).otherwise(0)
    c = c.withColumn("_b", bucket.cast("int"))
    w_in = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_below_in", F.coalesce(F.sum("_n").over(w_in), F.lit(0)))
    totals = c.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    w_b = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.withColumn("_below_b", F.coalesce(F.sum("_bn").over(w_b), F.lit(0))).select(*by, "_b", "_below_b")
    c = c.join(offs, [*by, "_b"])
    contrib = F.col("_p") * (F.col("_below_in") + F.col("_below_b") + F.col("_n") * 0.5)
    agg = c.groupBy(*by).agg(F.sum(contrib).alias("_num"), F.sum("_p").alias("_P"), F.sum("_n").alias("_N"))
    value = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P") * F.col("_N")))
    return agg.select(*by, F.round(value, 4).alias("auc"))


def logloss_expr(label: str, prob: str):
    p = F.least(F.greatest(F.col(prob), F.lit(LOGLOSS_EPS)), F.lit(1 - LOGLOSS_EPS))
    t = F.col(label)
    return -(t * F.log(p) + (1 - t) * F.log(1 - p))


def classification_metrics(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, AUC, clipped log loss (4 places) and RMSE (root of the 4-place MSE) per group."""
    by = list(by)
    d = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    base = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(logloss_expr(label, score)), 4).alias("logloss"),
        F.sqrt(F.round(F.avg((F.col(score) - F.col(label)) ** 2), 4)).alias("rmse"),
    )
    a = auc(d, label, score, by)
    return base.join(a, by, "left").select(*by, "n", "auc", "logloss", "rmse") if by else base.crossJoin(a).select("n", "auc", "logloss", "rmse")
