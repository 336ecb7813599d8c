"""Metric series jobs against reference SQL, and reducer/statistics cases with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql
from vireo.operators.series import reducers
from vireo.plans import metrics

EXACT = [
    "metric_series_load", "time_bucket_average", "fill_series_gaps", "fill_previous_linear", "series_reducers",
    "series_stats", "counter_increase", "value_histogram", "value_heatmap", "stacked_series", "trim_series_edges",
    "period_stats", "counter_wrap_rate", "non_negative_derivative", "over_time_aggregates", "counter_rate",
    "series_integral", "drop_empty_series", "series_point_functions", "series_time_shift",
    "series_filter_by_tags_and_summary", "sql_time_group_nearest", "series_summarize", "series_to_events",
    "cross_series_aggregate", "group_by_node", "top_series_by_average", "metric_absence", "host_summary_merge",
    "percentile_outlier_removal", "values_as_of", "jobs_wide_table", "bucket_aggregates_extended",
    "latency_bucket_counts", "latency_quantile", "retention_rollup", "weighted_average_series", "auto_downsample",
    "log_value_heatmap", "linear_trend_prediction", "series_alias_sort", "distinct_tag_values", "moving_window_stats",
    "bounded_gap_fill", "threshold_bands",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, small, name):
    assert_matches_sql(getattr(metrics, name)(spark, small), name, small)


def _series(spark, values):
    t0 = dt.datetime(2018, 1, 20)
    rows = [("m", "h", "j", None, t0 + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, host string, job string, le string, ts timestamp, value double")


@pytest.mark.parametrize(
    "values, expect",
    [
        ([1.0, 2.0, 3.0], dict(sum=6.0, max=3.0, avg=2.0)),
        ([1.0, 2.0, 3000.0], dict(median=2.0)),
        ([1.0, 2.0, 4.0, 3000.0], dict(median=3.0)),
        ([3.0, None, None, 3.0], dict(avg=3.0, n_non_null=2)),
        ([None, None], dict(avg=None, n_non_null=None, diff=None, n_all=2)),
        ([30.0, 40.0], dict(diff=10.0)),
        ([5.0], dict(diff=0.0, percent_diff=0.0)),
    ],
)
def test_reducer_cases(spark, values, expect):
    row = reducers(_series(spark, values), ["metric", "host", "job", "le"]).first().asDict()
    for k, v in expect.items():
        assert row[k] == pytest.approx(v) if v is not None else row[k] is None, k


def test_percent_diff(spark):
    row = reducers(_series(spark, [30.0, 40.0]), ["metric", "host", "job", "le"]).first()
    assert row.percent_diff == pytest.approx(100.0 / 3)


def test_histogram_example(spark, tmp_path):
    # Hand-made cpu values: 1, 2, 10, 11, 17, 20, 29 with bucket size 5.
    t0 = dt.datetime(2018, 1, 20)
    rows = [("cpu_usage", "h", "j", None, t0 + dt.timedelta(minutes=i), float(v), "j.h.cpu_usage") for i, v in enumerate([1, 2, 10, 11, 17, 20, 29])]
    spark.createDataFrame(rows, "metric string, host string, job string, le string, ts timestamp, value double, name string").write.parquet(str(tmp_path / "metric_points.parquet"))
    got = {r.bucket: r["count"] for r in metrics.value_histogram(spark, str(tmp_path)).collect()}
    assert got == {0.0: 2, 5.0: 0, 10.0: 2, 15.0: 1, 20.0: 1, 25.0: 1}
