"""The broker's day-first time text, such as ``27/04/2026 09:05:31.250``, and time spans."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallylake.schemas import DATE, TIME

MIN_VALID_DATE = "1900-01-01"
MAX_VALID_YEAR = 2099
_MILLISECONDS_PER_HOUR = 3_600_000
_FULL_TIMESTAMP_LENGTH = len("27/04/2026 09:05:31.250")

_DAY_IN_EVERY_MONTH = r"(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])"
_DAY_29_OR_30 = r"(?:29|30)/(?:0?[13-9]|1[0-2])"
_DAY_31 = r"31/(?:0?[13578]|1[02])"
_LEAP_DAY = r"29/0?2/(?!1900)(?:19|20)(?:[02468][048]|[13579][26])"
_DATE_PATTERN = (
    rf"(?:{_DAY_IN_EVERY_MONTH}|{_DAY_29_OR_30}|{_DAY_31})/(?:19|20)\d\d|{_LEAP_DAY}"
)
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,3})?"

# The regex validates month lengths and leap years, so filtering on it needs no parsing and a
# query plan that never uses the closing time never converts it.
TIMESTAMP_PATTERN = rf"\A(?:{_DATE_PATTERN}) {_TIME_PATTERN}\z"


def is_valid_timestamp(raw: Column) -> Column:
    """Check whether the entire string is a valid timestamp from 1900 to 2099. Nulls propagate."""
    return raw.rlike(TIMESTAMP_PATTERN)


def is_malformed_timestamp(raw: Column) -> Column:
    """Check whether the string is an invalid timestamp. Null is not considered malformed."""
    return raw.isNotNull() & ~is_valid_timestamp(raw)


def parse_time(raw: Column) -> Column:
    """Parse a day-first timestamp. Validate it first: malformed input gives undefined results.

    Reordering the date and casting costs about half as much as a format-based parser.
    """
    day, month, year, time_part = (
        raw.substr(*span) for span in ((1, 2), (4, 2), (7, 4), (11, 13))
    )
    by_position = F.concat(year, F.lit("-"), month, F.lit("-"), day, time_part)
    by_regex = F.regexp_replace(raw, r"\A(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    year_first = F.when(
        F.octet_length(raw) == _FULL_TIMESTAMP_LENGTH, by_position
    ).otherwise(by_regex)
    return _cast_unless_null(year_first, TIME, raw)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a day-first string, to the millisecond, without time zone conversion."""
    return F.regexp_replace(
        timestamp.cast("string"), r"\A(\d+)-(\d+)-(\d+)(.{1,13}).*", "$3/$2/$1$4"
    )


def time_literal(timestamp: datetime) -> Column:
    """Create a UTC timestamp literal that is independent of the Python and session time zones."""
    return F.lit(timestamp.isoformat()).cast(TIME)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def date_of(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _cast_unless_null(timestamp, DATE, timestamp)


def _cast_unless_null(value: Column, data_type: DataType, source: Column) -> Column:
    """Cast ``value`` so Catalyst can infer that the result is null only when ``source`` is null.

    A later ``IS NOT NULL`` filter is then pushed down to the scan instead of reparsing the string.
    """
    non_nullable = F.coalesce(
        value.try_cast(data_type), F.lit(MIN_VALID_DATE).cast(data_type)
    )
    return F.when(source.isNotNull(), non_nullable)


def milliseconds(span: Column) -> Column:
    """Convert an interval to milliseconds, the precision of the broker's timestamps."""
    return (span * 1000).cast("long")


def milliseconds_since_min_date(timestamp: Column) -> Column:
    """Return milliseconds since ``MIN_VALID_DATE``, which is non-negative for valid timestamps."""
    return milliseconds(timestamp - F.lit(MIN_VALID_DATE).cast(TIME))


def time_sort_key(timestamp: Column, tie_breaker: Column) -> Column:
    """Build a numeric key that sorts by timestamp, then by id or amount; null for a null timestamp.

    A min or max over a numeric key can use hash aggregation, whereas a struct requires a sort.
    """
    return (
        milliseconds_since_min_date(timestamp).cast("decimal(13,0)") * Decimal(10**20)
        + tie_breaker
    )


def milliseconds_to_hours(elapsed_milliseconds: Column) -> Column:
    """Convert milliseconds to hours without rounding."""
    return elapsed_milliseconds.cast("double") / _MILLISECONDS_PER_HOUR


def hours(span: Column) -> Column:
    """Convert an interval to hours without rounding."""
    return milliseconds_to_hours(milliseconds(span))


def rounded_hours(span: Column) -> Column:
    """Convert an interval to hours, rounded exactly to four decimals, half away from zero."""
    scaled_hours = milliseconds(span) / (_MILLISECONDS_PER_HOUR // 10_000)
    rounded = (scaled_hours + F.signum(scaled_hours) / 2).cast("long")
    return (rounded * Decimal("0.0001")).cast("decimal(12,4)")
