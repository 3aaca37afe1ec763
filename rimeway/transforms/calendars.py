"""Builders for the time and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofyear,
    format_string,
    get,
    greatest,
    lit,
    month,
    monthname,
    pmod,
    quarter,
    rpad,
    trunc,
    unix_date,
    weekofyear,
    when,
    year,
)

from rimeway.functions.timekeys import FIRST_DAY, LAST_DAY, date_to_key

UNKNOWN_TIME_KEY = -1

# (short name, time range) labels for the six four-hour periods of a day, starting at midnight.
TIME_PERIODS = (
    ("Late Night", "Midnight-4AM"),
    ("Early Morning", "4AM-8AM"),
    ("Morning", "8AM-Noon"),
    ("Afternoon", "Noon-4PM"),
    ("Evening", "4PM-8PM"),
    ("Night", "8PM-Midnight"),
)
PERIOD_HOURS = 24 // len(TIME_PERIODS)

# (short name, time range) labels for the two halves of a day, starting at 08:00.
DAY_HALVES = (("Day", "8AM-8PM"), ("Night", "8PM-8AM"))

# Labels for the calendar quarters.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")

# English ordinal suffixes by last digit; all other days, and the 11th to 13th, end in "th".
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd"}


def _label_at(labels, index: Column) -> Column:
    return get(lit(list(labels)), index.cast("int"))


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per hour of the day, plus an unknown member with zeros and placeholders."""
    timek = col("id").cast("int")
    is_known = timek != UNKNOWN_TIME_KEY
    hour = greatest(timek, lit(0))

    def label_or_unknown(label: Column, placeholder: str = "Unknown") -> Column:
        return when(is_known, label).otherwise(placeholder)

    def build_period_columns(name: str, labels, index: Column) -> dict[str, Column]:
        return {
            name: label_or_unknown(
                _label_at(
                    (f"{abbrev} ({time_range})" for abbrev, time_range in labels), index
                )
            ),
            f"{name}_abbrev": label_or_unknown(
                _label_at((abbrev for abbrev, _ in labels), index), "Unk"
            ),
        }

    columns = {
        "timek": timek,
        "time": format_string("%02d:00:00", hour),
        "hour": when(is_known, (hour + 11) % 12 + 1).otherwise(0).cast("smallint"),
        "military_hour": hour.cast("smallint"),
        "minute": lit(0),
        "second": lit(0),
        "minute_of_day": hour * 60,
        "second_of_day": hour * 3600,
        "quarter_hour": label_or_unknown(
            format_string("%02d:00 – %02d:14", hour, hour)
        ),
        "am_pm": label_or_unknown(_label_at(("AM", "PM"), hour / 12)),
        **build_period_columns("day_night", DAY_HALVES, pmod(hour - 8, lit(24)) / 12),
        **build_period_columns("time_period", TIME_PERIODS, hour / PERIOD_HOURS),
    }
    return (
        spark.range(UNKNOWN_TIME_KEY, 24, numPartitions=1)
        .withColumns(columns)
        .drop("id")
    )


def _format_ordinal(day: int) -> str:
    return f"{day}{'th' if 11 <= day <= 13 else ORDINAL_SUFFIXES.get(day % 10, 'th')}"


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions for the given date column.

    `year_actual` is the ISO year, to match the ISO week, while the first and last day of the year
    follow the calendar year. Day and month names are right-padded with spaces to 9 characters, and
    `mmddyyyy` to 10.
    """
    weekday = F.weekday(day) + 1
    monday = trunc(day, "week")
    iso_year = year(date_add(monday, 3))
    period_bounds = {
        "first_day_of_week": monday,
        "last_day_of_week": date_add(monday, 6),
    }
    for period, months in (("month", 1), ("quarter", 3), ("year", 12)):
        start = trunc(day, period)
        period_bounds[f"first_day_of_{period}"] = start
        period_bounds[f"last_day_of_{period}"] = date_sub(add_months(start, months), 1)
    return {
        "datek": date_to_key(day),
        "date_actual": day,
        "epoch": unix_date(day).cast("bigint") * 86400,
        "day_suffix": _label_at(map(_format_ordinal, range(1, 32)), F.day(day) - 1),
        "day_name": rpad(date_format(day, "EEEE"), 9, " "),
        "day_of_week": weekday,
        "day_of_month": F.day(day),
        "day_of_quarter": datediff(day, period_bounds["first_day_of_quarter"]) + 1,
        "day_of_year": dayofyear(day),
        "week_of_month": ceil(F.day(day) / 7).cast("int"),
        "week_of_year": weekofyear(day),
        "week_of_year_iso": format_string(
            "%d-W%02d-%d", iso_year, weekofyear(day), weekday
        ),
        "month_actual": month(day),
        "month_name": rpad(date_format(day, "MMMM"), 9, " "),
        "month_name_abbreviated": monthname(day),
        "quarter_actual": quarter(day),
        "quarter_name": _label_at(QUARTER_NAMES, quarter(day) - 1),
        "year_actual": iso_year,
        **period_bounds,
        "mmyyyy": date_format(day, "MMyyyy"),
        "mmddyyyy": rpad(date_format(day, "MMddyyyy"), 10, " "),
        "weekend_indr": weekday >= 6,
    }


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day from `start_date` to `end_date` inclusive, in date order."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("_day")
    )
    return days.withColumns(date_attributes(col("_day"))).drop("_day")
