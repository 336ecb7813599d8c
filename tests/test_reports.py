"""Reports and series functions against reference SQL, and tag comparisons with known answers."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from vireo.plans import forecast, logchecks, metrics, serving

JOBS = [
    metrics.sum_series_with_wildcards, metrics.range_change_functions, metrics.series_tag_filters, metrics.host_load_ratio,
    metrics.series_outside_percentile, forecast.revenue_month_to_date, logchecks.workflow_backfill_plan, serving.serving_hourly_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_matches_sql(spark, small, job):
    assert_matches_sql(job(spark, small), job.__name__, small)


@pytest.mark.parametrize(
    "operator, value, found",
    [
        ("<", 5, ["0.5"]), (">", 0.1, ["0.5", "5", "+Inf"]), ("=", "5", ["5"]), ("!=", "5", ["0.5", "+Inf", "1d"]),
        ("=~", "^0", ["0.5"]), ("iwildcard", "+iN*", ["+Inf"]), ("iin", ["1D"], ["1d"]), ("not in", ["5", "1d"], ["0.5", "+Inf"]),
    ],
)
def test_tag_conditions(spark, operator, value, found):
    rows = spark.createDataFrame([("0.5",), ("5",), ("+Inf",), ("1d",), (None,)], "le string")
    assert [r.le for r in rows.filter(metrics.tag_condition("le", operator, value)).collect()] == found
