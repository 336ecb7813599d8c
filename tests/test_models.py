"""Model jobs judged by what they promise: ranked checkpoints, class scores, forecast errors."""

from __future__ import annotations

import glob
import os

import numpy as np

from vireo.plans import forecast


def test_forecast_beats_the_day_before(spark, tiny):
    found = forecast.revenue_forecast_backtest(spark, tiny).cache()
    days = forecast.revenue_lag_windows(spark, tiny).filter("split = 'test'").selectExpr("shop_id", "day", "exp(lags[55]) AS before")
    ours, naive = found.join(days, ["shop_id", "day"]).selectExpr("avg(ape)", "avg(100 * abs(actual - before) / actual)").first()
    assert found.count() == days.count() and ours < naive
