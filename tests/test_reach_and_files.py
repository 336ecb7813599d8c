"""Device reach from sketches, rewritten log files and the judgement of recommendation lists."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vireo.plans import logchecks, recommender
from vireo.plans.logchecks import playback_error_files
from vireo.sources.delimited import write_delimited_days
from vireo.sources.playlog import PLAY_LOG_COLUMNS


def test_device_reach(spark, small):
    plays = recommender.valid_plays(spark, small).filter("hid IS NOT NULL").select("event_ts", "videotype", "hid").toPandas()
    got = {(r.grain, r.period_start, r.videotype): r.devices for r in logchecks.device_reach_rollup(spark, small).collect()}
    seen = {}
    for ts, kind, hid in plays.itertuples(index=False):
        day = ts.normalize()
        for grain, start in (("hour", ts.floor("h")), ("day", day), ("week", day - pd.Timedelta(days=ts.dayofweek)), ("month", day.replace(day=1))):
            for k in (kind, None):
                seen.setdefault((grain, start.to_pydatetime(), k), set()).add(hid)
    assert set(got) == set(seen)
    for key, devices in seen.items():
        assert abs(got[key] - len(devices)) <= max(2, 0.05 * len(devices))


def test_error_files_keep_every_field(spark, tmp_path):
    # Made-up log rows with separators, quotes and line breaks inside fields.
    base = {c: "x" for c in PLAY_LOG_COLUMNS} | {"ds": "2018-01-05", "servertime": "01/05/2018 12:03:04 AM"}
    odd = [" 41 ", "NULL", None, "", " null", 'a "b", c', "7"]
    rows = [base | {"errorcode": code, "vid": f' {i}\t,"q"\r\nnext ', "starttime": None} for i, code in enumerate(odd)] + [base | {"servertime": "soon", "errorcode": "7", "ds": "2018-01-06"}] * 2
    df = spark.createDataFrame([tuple(r[c] for c in PLAY_LOG_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in PLAY_LOG_COLUMNS))
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        playback_error_files(spark, source, target)
    write_delimited_days(df, source)
    got = sorted((r.errorcode, r.servertime, r.vid, r.starttime, r.ds) for r in playback_error_files(spark, source, target).collect())
    midnight = "2018-01-05 00:03:04"
    assert got == sorted([
        ("41", midnight, ' 0\t,"q"\r\nnext ', None, "2018-01-05"), ('a "b", c', midnight, ' 5\t,"q"\r\nnext ', None, "2018-01-05"),
        ("7", midnight, ' 6\t,"q"\r\nnext ', None, "2018-01-05"), ("7", "soon", "x", "x", "2018-01-06"), ("7", "soon", "x", "x", "2018-01-06"),
    ], key=lambda r: r[:3])
    with pytest.raises(AnalysisException):
        playback_error_files(spark, source, target)
    assert playback_error_files(spark, source, target, mode="overwrite").count() == 5


def test_backtest(spark, small):
    rows = recommender.recommendation_backtest(spark, small).collect()
    ranked = recommender.recommendation_candidates(spark, small).collect()
    later = recommender.impression_labels(spark, small).filter(F.col("split").isin("val", "test") & (F.col("label") == 1)).collect()
    relevant = {(r.hid, r.vid) for r in later}
    users = {r.hid for r in ranked} & {h for h, _ in relevant}
    relevant = {p for p in relevant if p[0] in users}
    for r in rows:
        listed = {(x.hid, x.vid) for x in ranked if x["rank"] <= r.k and x.hid in users}
        hits = listed & relevant
        assert (r.users, r.recommended, r.relevant, r.hits) == (len(users), len(listed), len(relevant), len(hits))
        assert r.hit_rate == (len({h for h, _ in hits}) / len(users) if users else None)
        assert r.precision == (len(hits) / len(listed) if listed else None) and r.recall == (len(hits) / len(relevant) if relevant else None)
    assert sorted(r.k for r in rows) == [10, 50, 100]
