"""Mixing sources to target weights by capped water-filling.

Every source is to give words in proportion to its weight, yet none may be repeated more
than ``max_epochs`` times.  What capped sources cannot give is shared out again by weight
until no source is above its cap.  Whole repetitions take every document; the fractional
one takes documents in the order of a seeded hash until the target is met, and only the
few documents at the very edge are taken in part.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Hash ranges per source; the edge of a fractional repetition lies in one of them.
RANGES = 4096


def water_level(sources: DataFrame, total: float) -> float:
    """The level L at which the sum of min(cap, weight * L) over all sources is ``total``.

    ``sources`` has ``weight`` and ``cap``.  The level is infinite if all caps are reached.
    """
    level, last = 0.0, -1.0
    while level > last:
        full = F.col("cap") < F.col("weight") * F.lit(level)
        capped, weight = sources.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return float("inf")
        last, level = level, max(level, (total - capped) / weight)
    return level


def mix_sources(docs: DataFrame, weights: Sequence[float], volume: float, max_epochs: float, seed: int = 11) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken``, all in words, to each row.

    ``weights`` go to the sources in the order of their names, a null source last, and
    start over when they run out.  The targets add up to ``volume`` times all words and
    stay at or below ``max_epochs`` times the source's words.  A null or empty text has
    no words and none are taken from it.  Columns of these names are replaced; rows are
    never dropped.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(RANGES))
    docs = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn("_place", place)
    ranges = materialize(docs.groupBy("source", "_place").agg(F.sum("size").alias("words")), "source-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    # One row per source: small enough to be numbered in one place.
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    sources = materialize(sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, volume * words)
    target = F.col("cap") if level == float("inf") else F.least("cap", F.col("weight") * F.lit(level))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = sources.withColumn("target", target).withColumn("_epochs", epochs)
    planned = planned.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")).select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_rest")
    # The range in which each source's fractional repetition ends, and the share taken of it.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_place")) - F.col("words")
    reach = ranges.withColumn("before", before).join(planned, F.col("source").eqNullSafe(F.col("_source"))).where("words > 0 AND before < _rest")
    edge = reach.groupBy("_source").agg(F.max_by(F.struct("_place", F.least(F.lit(1.0), (F.col("_rest") - F.col("before")) / F.col("words")).alias("share")), "_place").alias("_edge"))
    edge = edge.withColumnRenamed("_source", "_edged")
    plan = planned.join(edge, F.col("_source").eqNullSafe(F.col("_edged")), "left").drop("_edged")
    # Written out, its size is known, and a small table is sent to the documents and not they to it.
    plan = materialize(plan, "source-plan")
    part = F.when(F.col("_place") < F.col("_edge._place"), 1.0).when(F.col("_place") == F.col("_edge._place"), F.col("_edge.share")).otherwise(0.0)
    taken = F.col("_epochs") * F.col("size") + F.round(F.col("size") * part)
    mixed = docs.join(plan, docs["source"].eqNullSafe(F.col("_source")), "left").withColumn("taken", taken.cast("long"))
    return mixed.drop("_place", "_source", "_epochs", "_rest", "_edge")


def _first_words(text: str, n: int) -> str:
    for i, word in enumerate(re.finditer(WORD, text), 1):
        if i == n:
            return text[: word.end()]
    return text


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each row as often as ``taken`` says, the last time perhaps only its first words."""
    copies = F.expr("taken div greatest(size, 1)")
    whole = mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    rest = F.expr("taken % greatest(size, 1)")
    cut = F.pandas_udf(lambda t, n: pd.Series([_first_words(*x) for x in zip(t, n)], dtype=object), "string")
    part = mixed.where(rest > 0).withColumn("text", cut("text", rest)).withColumn("_copy", F.lit(0).cast("long"))
    return whole.unionByName(part).drop("_copy")
