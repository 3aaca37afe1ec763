"""Test the generated date and time dimensions against Python's calendar."""

import calendar
from datetime import date, time, timedelta

from rimeway.transforms.calendars import build_date_dimension, build_time_dimension
from rimeway.warehouse.tables import DIM_DATE, DIM_TIME
from tests.support.compare import to_tuples, grouped

PERIOD_LABELS = [
    "Late Night (Midnight-4AM)",
    "Early Morning (4AM-8AM)",
    "Morning (8AM-Noon)",
    "Afternoon (Noon-4PM)",
    "Evening (4PM-8PM)",
    "Night (8PM-Midnight)",
]


def month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def date_row(day: date) -> tuple:
    iso_year, week, weekday = day.isocalendar()
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, 3 * quarter - 2, 1)
    ordinal_suffixes = {
        1: "st",
        21: "st",
        31: "st",
        2: "nd",
        22: "nd",
        3: "rd",
        23: "rd",
    }
    return (
        int(f"{day:%Y%m%d}"),
        day,
        calendar.timegm(day.timetuple()),
        f"{day.day}{ordinal_suffixes.get(day.day, 'th')}",
        f"{day:%A}".ljust(9),
        weekday,
        day.day,
        (day - quarter_start).days + 1,
        int(f"{day:%j}"),
        (day.day + 6) // 7,
        week,
        f"{day:%G-W%V-%u}",
        day.month,
        f"{day:%B}".ljust(9),
        f"{day:%b}",
        quarter,
        ["First", "Second", "Third", "Fourth"][quarter - 1],
        iso_year,
        date.fromisocalendar(iso_year, week, 1),
        date.fromisocalendar(iso_year, week, 7),
        day.replace(day=1),
        month_end(day.year, day.month),
        quarter_start,
        month_end(day.year, 3 * quarter),
        date(day.year, 1, 1),
        date(day.year, 12, 31),
        f"{day:%m%Y}",
        f"{day:%m%d%Y}  ",
        weekday > 5,
    )


def time_row(hour: int) -> tuple:
    time_of_day = time(hour)
    day_night = "Day (8AM-8PM)" if 8 <= hour < 20 else "Night (8PM-8AM)"
    period = PERIOD_LABELS[hour // 4]
    numeric_fields = (int(f"{time_of_day:%I}"), hour, 0, 0, 60 * hour, 3600 * hour)
    labels = (
        day_night,
        day_night.partition(" (")[0],
        period,
        period.partition(" (")[0],
    )
    return (
        hour,
        str(time_of_day),
        *numeric_fields,
        f"{time_of_day:%H}:00 – {time_of_day:%H}:14",
        f"{time_of_day:%p}",
        *labels,
    )


def test_date_dimension_covers_2000_to_2079_in_order(spark):
    dimension_df = build_date_dimension(spark)
    assert dimension_df.dtypes == DIM_DATE.conform(dimension_df).dtypes
    days = [date(2000, 1, 1) + timedelta(days=n) for n in range(29_220)]
    assert days[-1] == date(2079, 12, 31)
    assert to_tuples(dimension_df.toArrow()) == list(map(date_row, days))


def test_time_dimension_has_every_hour_and_unknown_member(spark):
    dimension_df = build_time_dimension(spark)
    assert dimension_df.dtypes == DIM_TIME.conform(dimension_df).dtypes
    unknown_member = (
        -1,
        "00:00:00",
        *[0] * 6,
        "Unknown",
        "Unknown",
        "Unknown",
        "Unk",
        "Unknown",
        "Unk",
    )
    assert to_tuples(dimension_df.toArrow()) == [
        unknown_member,
        *map(time_row, range(24)),
    ]
