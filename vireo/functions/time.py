"""Time parsing and bucketing expressions.

Bucketing works on epoch microseconds so it is exact and independent of the
session zone; parsing of zone-less text assumes the session zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Player log formats: server time with a 12-hour clock and an unpadded hour,
# and the 24-hour start/end times.
SERVERTIME_FORMAT = "MM/dd/yyyy h:mm:ss a"
PLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

US_PER_SEC = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_servertime(c) -> Column:
    """Server time text to a timestamp; null when it does not parse (12 AM is hour 0)."""
    return F.try_to_timestamp(col(c), F.lit(SERVERTIME_FORMAT))


def parse_play_time(c) -> Column:
    return F.try_to_timestamp(col(c), F.lit(PLAY_TIME_FORMAT))


def play_duration_ms(start_ts, end_ts, reported) -> Column:
    """End minus start in ms (1 when not positive) if both times are known, else the reported value."""
    start_ts, end_ts = col(start_ts), col(end_ts)
    diff = F.unix_millis(end_ts) - F.unix_millis(start_ts)
    reported_ms = F.expr(f"try_cast({reported} AS BIGINT)") if isinstance(reported, str) else reported
    return F.when(start_ts.isNotNull() & end_ts.isNotNull(), F.greatest(diff, F.lit(1))).otherwise(reported_ms)


def epoch_seconds(c) -> Column:
    """Timestamp to fractional epoch seconds."""
    return F.unix_micros(col(c)) / F.lit(float(US_PER_SEC))


def floor_to(c, seconds: int) -> Column:
    """Largest multiple of ``seconds`` since the epoch that is <= the timestamp."""
    step = seconds * US_PER_SEC
    return F.timestamp_micros(F.floor(F.unix_micros(col(c)) / F.lit(step)).cast("bigint") * F.lit(step))


def floor_from(c, seconds: int, origin) -> Column:
    """Bucket start aligned to ``origin`` (a timestamp literal or column)."""
    step = seconds * US_PER_SEC
    o = F.unix_micros(origin if isinstance(origin, Column) else F.lit(origin).cast("timestamp"))
    k = F.floor((F.unix_micros(col(c)) - o) / F.lit(step)).cast("bigint")
    return F.timestamp_micros(o + k * F.lit(step))


def round_to_nearest(c, seconds: int) -> Column:
    """Nearest bucket boundary: floor(ms / step + 0.5) * step."""
    step_ms = seconds * 1000
    return F.timestamp_millis(F.floor(F.unix_millis(col(c)) / F.lit(float(step_ms)) + F.lit(0.5)).cast("bigint") * F.lit(step_ms))


def ts_lit(text: str) -> Column:
    """A UTC timestamp literal from 'yyyy-MM-dd HH:mm[:ss]' text."""
    return F.to_timestamp(F.lit(text))


def time_grid(start: str, end: str, step_seconds: int, include_end: bool = False) -> Column:
    """Array of grid timestamps from ``start`` in ``step_seconds`` steps, stopping before ``end``
    (or at it when ``include_end``)."""
    stop = ts_lit(end) if include_end else ts_lit(end) - F.expr("INTERVAL 1 MICROSECOND")
    return F.sequence(ts_lit(start), stop, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(step_seconds)))


def normalize_epoch(c) -> Column:
    """Numeric epoch in seconds, milliseconds or nanoseconds to a timestamp:
    [1e9, 1e10) are seconds, [1e18, 1e19) nanoseconds, anything else milliseconds."""
    v = col(c).cast("double")
    return (
        F.when((v >= 1e9) & (v < 1e10), F.timestamp_micros((v * 1e6).cast("bigint")))
        .when((v >= 1e18) & (v < 1e19), F.timestamp_micros((v / 1e3).cast("bigint")))
        .otherwise(F.timestamp_micros((v * 1e3).cast("bigint")))
    )
