"""Streams equal their batch form, survive a restart, and files round-trip."""

from __future__ import annotations

import os

from conftest import assert_matches_sql
from vireo.streaming import jobs


def test_stream_windows_match_batch(spark, small):
    assert_matches_sql(jobs.stream_series_windows(spark, small), "stream_series_windows", small)


def test_stream_join_and_ingest_match_batch(spark, small):
    assert_matches_sql(jobs.stream_feedback_join(spark, small), "stream_feedback_join", small)
    assert_matches_sql(jobs.prediction_log_ingest(spark, small), "prediction_log_ingest", small)


def test_ingest_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    work = str(tmp_path / "ingest")
    first = jobs.prediction_log_ingest(spark, small, work_dir=work).count()
    # Running again on the same checkpoint processes nothing new.
    second = jobs.prediction_log_ingest(spark, small, work_dir=work).count()
    assert first == second > 0


def test_stream_alerts_equal_batch(spark, tiny):
    from vireo.plans.alerts import alert_state_history_rows

    streamed = sorted(jobs.stream_alert_states(spark, tiny).collect())
    assert streamed == sorted(alert_state_history_rows(spark, tiny).collect())


def test_small_files(spark, tmp_path):
    from vireo.sources.files import exists, is_file, read_text, write_text

    path = str(tmp_path / "_note.txt")
    assert not exists(spark, path) and not is_file(spark, str(tmp_path))
    write_text(spark, path, "first, longer text")
    write_text(spark, path, "zweite Zeile: ä\n")
    assert is_file(spark, path) and read_text(spark, path) == "zweite Zeile: ä\n"
