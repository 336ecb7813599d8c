"""Usage reports: against reference SQL, and sketched percentiles within their allowed ranks."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from conftest import assert_matches_sql
from vireo.operators.smoothing import exponential_average
from vireo.plans import metrics, usage


@pytest.mark.parametrize("job", [usage.busy_host_memory, usage.marked_region_impact], ids=lambda job: job.__name__)
def test_matches_sql(spark, small, job):
    assert_matches_sql(job(spark, small), job.__name__, small)


def test_zero_line_without_busy_hosts(spark, tiny):
    rows = usage.busy_host_memory(spark, tiny, above=1e9).collect()
    assert len(rows) == 576 and {(r.name, r.host, r.job, r.value) for r in rows} == {("constantLine(0)", None, None, 0.0)}


def test_percentiles_have_allowed_ranks(spark, tiny):
    keys = ["metric", "host", "job"]
    pts = metrics.points(spark, tiny, usage.USAGE_METRICS).filter("value is not null").toPandas()
    got = usage.rolling_usage_percentiles(spark, tiny).toPandas()
    expected = 0
    ticks = [datetime(2018, 1, 20) + timedelta(minutes=5 * i) for i in range(1, 577)]
    found = {(*k, t): r for *k, t, r in zip(*[got[c] for c in keys], got["tick"], got[["n", "p50", "p95", "p99"]].to_numpy())}
    for key, series in pts.groupby(keys):
        series = series.sort_values("ts")
        times, values = series["ts"].to_numpy(), series["value"].to_numpy()
        for tick in ticks:
            lo, hi = np.searchsorted(times, [np.datetime64(tick - timedelta(days=1)), np.datetime64(tick)], side="right")
            if lo == hi:
                continue
            expected += 1
            window, n = np.sort(values[lo:hi]), hi - lo
            count, *percentiles = found[(*key, tick)]
            assert count == n and percentiles == sorted(percentiles)
            for q, value in zip((0.5, 0.95, 0.99), percentiles):
                low, high = max(math.floor((q - 0.01) * n), 1), min(math.ceil((q + 0.01) * n) + 1, n)
                assert window[low - 1] <= value <= window[high - 1]
    assert expected == len(got)


@pytest.mark.parametrize("block_seconds", [900, 24 * 3600])
def test_smoothing_in_blocks_equals_one_pass(spark, tiny, block_seconds):
    pts = metrics.points(spark, tiny, ["cpu_usage"]).filter("value is not null").cache()
    got = exponential_average(pts, ["host", "job"], 2 / 11, block_seconds).toPandas().sort_values(["host", "job", "ts"])
    plain = pts.toPandas().sort_values(["host", "job", "ts"])
    expected = plain.groupby(["host", "job"])["value"].transform(lambda v: v.ewm(alpha=2 / 11, adjust=False).mean())
    assert (got["ts"].to_numpy() == plain["ts"].to_numpy()).all()
    np.testing.assert_allclose(got["ema"].to_numpy(), expected.to_numpy(), rtol=1e-9)
