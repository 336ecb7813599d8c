"""Inference graphs applied to whole request tables.

A graph is a tree of units.  Each unit may transform the input, route it to
one child (or all children), combine the children's outputs and transform
the output.  Over a table this becomes: a branch column per router,
``filter`` per branch, ``unionByName`` of the branches, and element-wise
combiners; routing and tags are recorded per row as maps.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from vireo.functions.udf import score_batches, sigmoid
from vireo.plans.serving import request_instances, requests, uniform

ALL_CHILDREN = -1


@dataclass
class Unit:
    """One unit of a graph.

    - ``transform_input`` / ``transform_output``: Column -> Column on ``features`` / ``score``.
    - ``model``: features -> score Column.
    - ``route``: DataFrame -> branch Column (ALL_CHILDREN runs every child).
    - ``combine``: list of score Columns -> score Column (default: first child).
    """

    name: str
    children: list["Unit"] = field(default_factory=list)
    transform_input: Callable[[Column], Column] | None = None
    transform_output: Callable[[Column], Column] | None = None
    model: Callable[[Column], Column] | None = None
    route: Callable[[DataFrame], Column] | None = None
    combine: Callable[[list[Column]], Column] | None = None
    tags: dict[str, str] = field(default_factory=dict)


def _merge_maps(base: Column, extra: Column) -> Column:
    """Both maps in one; the later entries win on a clash."""
    return F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(extra), k)), extra)


def score_graph(df: DataFrame, unit: Unit) -> DataFrame:
    """Apply ``unit`` to rows (features, routing map, tags map); adds/overwrites ``score``.

    Every row stays one row.  A router's branch picks one child's score, tags and routes;
    ``ALL_CHILDREN`` folds those of all children, as a unit without a router does.  Any
    other branch is an error.  What a child does to its input its siblings don't see.
    """
    if unit.transform_input:
        df = df.withColumn("features", unit.transform_input(F.col("features")))
    if unit.tags:
        # A tag that a request or an outer unit already set stays.
        own = F.create_map(*[F.lit(x) for item in unit.tags.items() for x in item])
        df = df.withColumn("tags", _merge_maps(own, F.col("tags")))
    if unit.model:
        df = df.withColumn("score", unit.model(F.col("features")))
    elif unit.children:
        kept = {c: f"_{unit.name}_{c}" for c in ("features", "tags", "routing")}
        if unit.route:
            branch = f"_{unit.name}_branch"
            df = df.withColumn(branch, unit.route(df).cast("int"))
            df = df.withColumn("routing", _merge_maps(F.col("routing"), F.create_map(F.lit(unit.name), F.col(branch))))
        df = df.withColumns({name: F.col(c) for c, name in kept.items()})
        results = []
        for i, child in enumerate(unit.children):
            df = score_graph(df.withColumns({c: F.col(name) for c, name in kept.items()}), child)
            result = {c: f"_{unit.name}_{c}_{i}" for c in ("score", "tags", "routing")}
            df = df.withColumns({name: F.col(c) for c, name in result.items()})
            results.append(result)
        merged = {"score": (unit.combine or (lambda cols: cols[0]))([F.col(r["score"]) for r in results])}
        for c in ("tags", "routing"):
            merged[c] = reduce(_merge_maps, [F.col(r[c]) for r in results])
        if unit.route:
            for c, folded in merged.items():
                chosen = F.when(F.col(branch) == ALL_CHILDREN, folded)
                for i, r in enumerate(results):
                    chosen = chosen.when(F.col(branch) == i, F.col(r[c]))
                merged[c] = chosen.otherwise(F.raise_error(F.concat(F.lit(f"{unit.name} has no branch "), F.coalesce(F.col(branch).cast("string"), F.lit("null")))))
        df = df.withColumns(merged | {"features": F.col(kept["features"])})
        df = df.drop(*kept.values(), *[name for r in results for name in r.values()], *([branch] if unit.route else []))
    if unit.transform_output:
        df = df.withColumn("score", unit.transform_output(F.col("score")))
    return df


def average(cols: list[Column]) -> Column:
    """Mean of child scores; null if any is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / len(cols)


def _mean_features(c: Column) -> Column:
    nn = F.filter(c, lambda x: x.isNotNull())
    return F.when(F.size(nn) > 0, F.aggregate(nn, F.lit(0.0), lambda a, x: a + x) / F.size(nn))


def _minmax(c: Column) -> Column:
    lo, hi = F.array_min(c), F.array_max(c)
    return F.transform(c, lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo)))


def ranker_graph(threshold: float = 0.5, ratio_a: float = 0.5) -> Unit:
    """The ranker graph: min-max scaling, an A/B router, model A on branch 0 and the
    average of models B and C on branch 1."""
    model_a = Unit("model-a", model=lambda f: sigmoid((_mean_features(f) - threshold) * 4), tags={"model": "a"})
    model_b = Unit("model-b", model=lambda f: sigmoid((F.element_at(f, 1) + F.element_at(f, 2) - 1) * 2), tags={"model": "b"})
    model_c = Unit("model-c", model=lambda f: sigmoid((F.element_at(f, 3) - F.element_at(f, 4)) * 2), tags={"model": "c"})
    ensemble = Unit("ensemble", children=[model_b, model_c], combine=average)
    router = Unit("ab-router", children=[model_a, ensemble],
                  route=lambda d: F.when(uniform("puid") <= ratio_a, F.lit(0)).otherwise(F.lit(1)))
    return Unit("ranker", children=[router], transform_input=_minmax)


def inference_graph_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every ranker request instance through the ranker graph, recording routes and tags."""
    inst = request_instances(spark, tables_dir).filter(F.col("deployment") == "ranker")
    tags = requests(spark, tables_dir).dropDuplicates(["puid", "ts"]).select("puid", "ts", F.coalesce(F.from_json("tags", MapType(StringType(), StringType())), F.create_map()).alias("tags"))
    rows = inst.join(tags, ["puid", "ts"], "left").select(
        "puid", "ts", "row_idx", "features",
        F.create_map().cast("map<string,int>").alias("routing"),
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")).alias("tags"),
    )
    return score_graph(rows, ranker_graph()).select("puid", "ts", "row_idx", "score", "routing", "tags")


def _logistic_model():
    """A user model: fixed logistic weights over the four request features (made available to
    every Python worker once)."""
    w = np.array([0.8, -0.5, 0.3, 0.1])
    b = -0.2

    def predict(x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-(x @ w + b)))

    return predict


def model_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a user-supplied model to every complete 4-feature request instance in Arrow batches."""
    inst = request_instances(spark, tables_dir).filter((F.size("features") == 4) & F.forall("features", lambda x: x.isNotNull()))
    return score_batches(inst, "features", _logistic_model, 4).select("puid", "ts", "row_idx", "deployment", "prediction")
