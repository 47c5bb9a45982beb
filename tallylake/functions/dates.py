"""Calendar fields and labels derived from a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name lookup is several times faster than formatting a date for every trade.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_MAX_NAME_LENGTH = len("September")


def trade_date_fields(date: Column) -> dict[str, Column]:
    """Build the silver and gold date columns. Names are padded to a fixed width and Sunday is 0."""
    return {
        "trade_year": F.year(date),
        "trade_month": F.month(date),
        "month_name": F.rpad(month_name(date), _MAX_NAME_LENGTH, " "),
        "day_of_week_num": F.dayofweek(date) - 1,
        "day_of_week_name": F.rpad(day_name(date), _MAX_NAME_LENGTH, " "),
        "iso_week": F.weekofyear(date),
        "trade_quarter": F.quarter(date),
    }


def month_name(date: Column) -> Column:
    """Return the English month name, e.g. ``March``."""
    return F.get(F.split(F.lit(_MONTHS), " "), F.month(date) - 1)


def month_short(date: Column) -> Column:
    """Return the three-letter English month abbreviation, e.g. ``Mar``."""
    return month_name(date).substr(1, 3)


def day_name(date: Column) -> Column:
    """Return the English weekday name, e.g. ``Monday``."""
    return F.get(F.split(F.lit(_WEEKDAYS), " "), F.weekday(date))


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday number used in the report (Monday = 1, Sunday = 7)."""
    return F.weekday(date) + 1


def report_week(date: Column) -> Column:
    """Return the report week (1 to 54). Weeks start on Sunday and week 1 contains 1 January."""
    days_since_first_sunday = F.dayofyear(date) + F.dayofweek(F.trunc(date, "year")) - 2
    return (F.floor(days_since_first_sunday / 7) + 1).cast("int")


def week_label(date: Column) -> Column:
    """Return the report week label, e.g. ``W07``."""
    return F.concat(F.lit("W"), F.lpad(report_week(date).cast("string"), 2, "0"))


def month_label(date: Column) -> Column:
    """Return the month and year label, e.g. ``Mar 2026``."""
    return F.concat(month_short(date), F.lit(" "), F.year(date).cast("string"))


def quarter_label(date: Column) -> Column:
    """Return the quarter label, e.g. ``Q1``."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def month_sort_key(date: Column) -> Column:
    """Return a key that sorts month labels chronologically, e.g. 202603."""
    return F.year(date) * 100 + F.month(date)


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date, "month")
