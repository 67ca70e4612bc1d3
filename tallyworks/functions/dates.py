"""Calendar periods and attributes, all independent of time zone and locale."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.numbers import column

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def add_weeks(date: Column | str, weeks: Column | int) -> Column:
    """Add the given number of weeks to the date."""
    return F.date_add(date, weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (F.datediff(end, start) / 7).cast("int")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Convert the date to a sequential month index."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    index = column(index)
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))


def year_month(date: Column | str) -> Column:
    """Format the date as a year-month string, such as 2024-03."""
    year = F.year(date).cast("string")
    month = F.month(date).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date": column,
    "date_key": lambda date: F.year(date) * 10_000
    + F.month(date) * 100
    + F.dayofmonth(date),
    "year": F.year,
    "quarter": lambda date: F.concat(F.lit("Q"), F.quarter(date).cast("string")),
    "month_number": F.month,
    "month_name": lambda date: F.lit(MONTH_NAMES)[F.month(date) - 1],
    "year_month": year_month,
    "week_number": F.weekofyear,
    "week_start": week_start,
    "day_name": lambda date: F.lit(DAY_NAMES)[F.weekday(date)],
    "is_weekend": lambda date: F.weekday(date) >= DAY_NAMES.index("Saturday"),
}
