"""Revenue reports by calendar: periods with their growth, and the closing report of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.calendar import shift, unit_end, unit_start
from vireo.operators.relational import null_safe_join
from vireo.sources.tables import read_table

# Per unit, how many periods back the same period of the year before lies.
PERIODS_PER_YEAR = {"week": 52, "month": 12, "quarter": 4, "year": 1}


def _revenue(spark, tables_dir) -> DataFrame:
    """Distinct rows (shop_id, day, revenue); NaN is no value."""
    rows = read_table(spark, tables_dir, "daily_revenue").filter(F.col("day").isNotNull()).dropDuplicates()
    return rows.select("shop_id", "day", F.nanvl("revenue", F.lit(None).cast("double")).alias("revenue"))


def _period_number(start: str, unit: str) -> Column:
    """Periods of one unit numbered without gaps, so that earlier ones lie a fixed distance back."""
    if unit == "week":
        return F.floor(F.datediff(start, F.lit("1970-01-05").cast("date")) / 7)
    return F.floor((F.year(start) * 12 + F.month(start) - 1) / (12 / PERIODS_PER_YEAR[unit]))


def _growth(earlier: Column) -> Column:
    return F.when(earlier != 0, 100 * (F.col("sum") - earlier) / earlier)


def revenue_calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's revenue per week, month, quarter and year, and its growth over the period and the year before.

    Days are reduced to periods first; growth then looks back in one window over the
    numbered periods of a shop instead of joining periods with each other.
    """
    units = F.explode(F.array(*[
        F.struct(F.lit(u).alias("unit"), unit_start("day", u).alias("start"), _period_number("day", u).alias("number")) for u in PERIODS_PER_YEAR
    ]))
    value = F.col("revenue")
    periods = _revenue(spark, tables_dir).select("shop_id", "day", "revenue", units.alias("p")).groupBy(
        "shop_id", F.col("p.unit").alias("unit"), F.col("p.start").alias("period_start"), F.col("p.number").alias("_number")
    ).agg(
        F.sum(value).alias("sum"), F.avg(value).alias("avg"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.max(F.when(value.isNotNull(), F.struct("day", value)))["revenue"].alias("last"),
        F.count(value).alias("days"), F.count_distinct(F.when(value.isNotNull(), F.col("day"))).alias("_covered"),
    )
    w = Window.partitionBy("shop_id", "unit").orderBy("_number")
    year_before, length = F.lit(None).cast("double"), F.lit(None).cast("int")
    for unit, back in PERIODS_PER_YEAR.items():
        of_unit = F.col("unit") == unit
        year_before = F.when(of_unit, F.sum("sum").over(w.rangeBetween(-back, -back))).otherwise(year_before)
        length = F.when(of_unit, F.datediff(unit_end("period_start", unit), "period_start") + 1).otherwise(length)
    return periods.select(
        "shop_id", "unit", "period_start", "sum", "avg", "min", "max", "last", "days", (F.col("_covered") == length).alias("complete"),
        _growth(F.sum("sum").over(w.rangeBetween(-1, -1))).alias("change_previous"), _growth(year_before).alias("change_year"),
    )


def relative_ranges(day: str) -> dict[str, tuple[Column, Column]]:
    """First and last day of each named range, as seen from ``day``."""
    today = F.col(day)

    def whole(unit: str, back: int = 0):
        inside = shift(day, -back, unit)
        return unit_start(inside, unit), unit_end(inside, unit)

    def last(n: int, unit: str):
        return F.date_add(shift(day, -n, unit), 1), today

    return {
        "This week": whole("week"), "This month": whole("month"), "This year so far": (unit_start(day, "year"), today),
        "Previous week": whole("week", 1), "Previous month": whole("month", 1), "Previous year": whole("year", 1),
        "Last 7 days": last(7, "day"), "Last 30 days": last(30, "day"), "Last 6 months": last(6, "month"),
        "Last 1 year": last(1, "year"), "Last 2 years": last(2, "year"),
    }


def revenue_relative_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's revenue in relative time ranges, as of the end of every month it reported in.

    A range is put together from totals of its whole months and from the single days left
    at its ends, so two years take 24 rows of a shop and not 730.
    """
    revenue = _revenue(spark, tables_dir)
    closings = revenue.select("shop_id", unit_end("day", "month").alias("as_of")).distinct()
    ranges = F.explode(F.array(*[
        F.struct(F.lit(name).alias("range"), a.alias("from_day"), b.alias("to_day")) for name, (a, b) in relative_ranges("as_of").items()
    ]))
    # One row per month of the calendar, range and part: small whatever the number of shops.
    day_in = F.explode(F.sequence("from_day", "to_day"))
    whole_month = (unit_start("_day", "month") >= F.col("from_day")) & (unit_end("_day", "month") <= F.col("to_day"))
    parts = closings.select("as_of").distinct().select("as_of", ranges.alias("r")).select("as_of", "r.*").select("*", day_in.alias("_day")).select(
        "as_of", "range", "from_day", "to_day", whole_month.alias("_whole"), F.when(whole_month, unit_start("_day", "month")).otherwise(F.col("_day")).alias("_part")
    ).distinct()

    def totals(start: Column, whole: bool) -> DataFrame:
        return revenue.groupBy("shop_id", start.alias("_part"), F.lit(whole).alias("_whole")).agg(F.sum("revenue").alias("_sum"), F.count("revenue").alias("_days"))

    amounts = totals(unit_start("day", "month"), True).unionByName(totals(F.col("day"), False))
    sums = amounts.join(parts, ["_part", "_whole"]).groupBy("shop_id", "as_of", "range").agg(F.sum("_sum").alias("revenue"), F.sum("_days").alias("days"))
    asked = closings.select("shop_id", "as_of", ranges.alias("r")).select("shop_id", "as_of", "r.*")
    return null_safe_join(asked, sums, ["shop_id", "as_of", "range"], "left").select(
        "shop_id", "as_of", "range", "from_day", "to_day", "revenue", F.coalesce("days", F.lit(0)).alias("days")
    )
