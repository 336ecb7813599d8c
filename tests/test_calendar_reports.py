"""Calendar arithmetic at month ends and in leap years, and the revenue reports built on it."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from vireo.functions.calendar import shift, unit_end, unit_start
from vireo.plans import revenue


@pytest.mark.parametrize("job", [revenue.revenue_calendar_periods, revenue.revenue_relative_ranges], ids=lambda job: job.__name__)
def test_matches_sql(spark, small, job):
    assert_matches_sql(job(spark, small), job.__name__, small)


@pytest.mark.parametrize(
    "expression, expected",
    [
        (lambda d: shift(d, -6, "month"), date(2015, 8, 29)), (lambda d: shift(d, 1, "year"), date(2017, 2, 28)),
        (lambda d: shift(d, -1, "quarter"), date(2015, 11, 29)), (lambda d: shift(d, 2, "week"), date(2016, 3, 14)),
        (lambda d: unit_start(d, "week"), date(2016, 2, 29)), (lambda d: unit_end(d, "week"), date(2016, 3, 6)),
        (lambda d: unit_end(d, "month"), date(2016, 2, 29)), (lambda d: unit_end(d, "quarter"), date(2016, 3, 31)),
        (lambda d: unit_start(d, "year"), date(2016, 1, 1)), (lambda d: unit_end(d, "day"), date(2016, 2, 29)),
    ],
)
def test_leap_day(spark, expression, expected):
    day = F.lit("2016-02-29").cast("date")
    assert spark.range(1).select(expression(day).alias("d")).first().d == expected


def test_values_that_are_missing(spark, tmp_path):
    nan = float("nan")
    rows = [(1, date(2018, 1, 1), 5.0), (1, date(2018, 1, 1), 5.0), (1, date(2018, 1, 2), nan), (1, date(2018, 2, 1), None), (2, date(2018, 1, 31), 0.0), (2, date(2018, 2, 5), 3.0)]
    spark.createDataFrame(rows, "shop_id bigint, day date, revenue double").write.parquet(str(tmp_path / "daily_revenue.parquet"))
    periods = {(r.shop_id, r.period_start): r for r in revenue.revenue_calendar_periods(spark, str(tmp_path)).filter("unit = 'month'").collect()}
    january, february = periods[1, date(2018, 1, 1)], periods[1, date(2018, 2, 1)]
    assert (january["sum"], january["last"], january.days, january.complete) == (5.0, 5.0, 1, False)
    assert (february["sum"], february["last"], february.days, february.change_previous) == (None, None, 0, None)
    assert periods[2, date(2018, 2, 1)].change_previous is None
    ranges = {(r.shop_id, r.as_of, r.range): (r.revenue, r.days) for r in revenue.revenue_relative_ranges(spark, str(tmp_path)).collect()}
    assert len(ranges) == 4 * 11
    assert ranges[1, date(2018, 2, 28), "This month"] == (None, 0) and ranges[1, date(2018, 2, 28), "Previous month"] == (5.0, 1)
