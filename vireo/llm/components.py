"""Connected components of a link table, by alternating star contractions.

Each pass hangs all neighbours of an id under the smallest of them, first the larger
neighbours and then the smaller ones.  The number of links never grows, no group of
neighbours is ever gathered, and after a few passes every id hangs under the smallest
id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.sources.workspace import materialize


def _contract(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("id", "other")
    least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    larger = both.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return smaller.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id in a link.

    ``links`` has two columns of ids, in any order and with repeats; links with a null
    are ignored.  An id without a link to another one has no row.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    mark = None
    while True:
        links = materialize(links, "links")
        last, mark = mark, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == last or not mark[0]:
            break
        links = _contract(links)
    return links.toDF("id", "component").union(links.select("low", "low").distinct())
