"""Vector search and near-duplicate vectors, against all pairs of small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vireo.llm.blocks import roots
from vireo.llm.vector_dedup import vector_groups
from vireo.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 32))
    near = base[:40] + 0.02 * rng.standard_normal((40, 32))
    vectors = np.vstack([base, near, base[:10], np.tile(base[3], (30, 1)), 3 * base[:5]]).astype(np.float32)
    good = [(i, v.tolist(), int(i % 150 % 3) if i < 190 else 0, "x") for i, v in enumerate(vectors)]
    one = [1.0] * 31
    odd = [(1000, None, 1), (1050, [0.0] * 32, 1), (1001, [math.nan, *one], 1), (1002, [None, *one], 1), (1003, [math.inf, *one], 1), (1004, [1.0, 2.0], 1), (None, [2.0, *one], 1), (1100, good[3][1], None)]
    return good, [(*r, "x") for r in odd]


def test_groups_equal_all_pairs(spark, rows):
    good, odd = rows
    got = {r.vec_id: r for r in vector_groups(spark.createDataFrame(good + odd, SCHEMA)).collect()}
    assert len(got) == len(good) + len(odd)
    x = np.array([r[1] for r in good], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    i, j = np.nonzero(np.triu((x @ x.T >= 0.98) & (labels[:, None] == labels), 1))
    links, root = np.bincount(np.r_[i, j], minlength=len(good)), roots(len(good), i, j)
    assert sum(got[k].n_links for k in range(len(good))) >= 0.99 * links.sum()
    assert all(got[k].n_links <= links[k] and got[k].component_id == root[k] for k in range(len(good)))
    assert all(got[r[0]].n_links == 0 and got[r[0]].component_id == r[0] and got[r[0]].kept for r in odd)


def test_top_products_equal_all_pairs(spark, rows):
    good, odd = rows
    # A repeated row counts once.
    got = top_products(spark.createDataFrame(good + odd + good[:60], SCHEMA), "vec_id % 50 = 0", 5).collect()
    usable = good + [odd[1], odd[7]]
    steps = {r[0]: np.floor(np.array(r[1], np.float32).astype(np.float64) * 256).astype(np.int64) for r in usable}
    expected = set()
    for q in steps:
        if q % 50 == 0:
            best = sorted((-int(steps[q] @ v), k) for k, v in steps.items() if k != q)[:5]
            expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_groups(none).count() == 0 and top_products(none, "vec_id % 50 = 0").count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.5], 1, ""), (1, [1.0, 0.5], 1, "")], SCHEMA)
    assert [tuple(r) for r in top_products(two, "vec_id % 50 = 0").collect()] == [(0, 1, 1, 256 * 256 + 128 * 128)]
    assert sorted(map(tuple, vector_groups(two).collect())) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_repeated_ids_keep_their_best_vector(spark):
    rows = [(0, [1.0, 0.0]), (1, [5.0, 0.0]), (1, [-5.0, 0.0]), (1, [-6.0, 1.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0]), (1, [5.0, 0.0])]
    found = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=2).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 327_680), (2, 3, 131_072)]
