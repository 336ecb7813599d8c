"""Calendar arithmetic on date columns: units that hold a day, and shifts by whole units.

Units are day, week (from Monday), month, quarter and year.  A shift by months or
longer keeps the day of the month, or takes the month's last day if that is earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vireo.functions.time import col

MONTHS = {"month": 1, "quarter": 3, "year": 12}
DAYS = {"day": 1, "week": 7}


def shift(day, n: int, unit: str) -> Column:
    """The day ``n`` units later, or earlier if ``n`` is negative."""
    if unit in MONTHS:
        return F.add_months(col(day), n * MONTHS[unit])
    return F.date_add(col(day), n * DAYS[unit])


def unit_start(day, unit: str) -> Column:
    """First day of the unit that holds the day."""
    return col(day).cast("date") if unit == "day" else F.trunc(col(day), unit)


def unit_end(day, unit: str) -> Column:
    """Last day of the unit that holds the day."""
    return F.date_sub(shift(unit_start(day, unit), 1, unit), 1)
