"""Tests of column expressions on boundary cases and against plain Python implementations."""

import csv
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from tallylake.functions import cells, classes, csv_text, dates, ratios, times
from tallylake.schemas import FEE


def assert_cases(spark, schema: str, column_fn, cases: dict) -> None:
    """Assert that the column function returns the expected value for each input in `cases`."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    input_df = spark.createDataFrame(rows, schema)
    actual_rows = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in actual_rows), strict=True)) == cases


def read_time(raw):
    return F.when(times.is_valid_timestamp(raw), times.parse_time(raw))


def test_timestamp_pattern_validates_calendar_dates(spark):
    def to_datetime_or_none(day, month, year):
        try:
            return datetime(year, month, day) if 1900 <= year <= 2099 else None
        except ValueError:
            return None

    date_parts = product([0, 1, 9, 28, 29, 30, 31, 32], range(14), range(1899, 2101))
    formats = "{}/{}/{} 0:00:00", "{:02d}/{:02d}/{} 00:00:00.000"
    cases = {
        fmt.format(*parts): to_datetime_or_none(*parts)
        for parts in date_parts
        for fmt in formats
    }
    assert_cases(spark, "raw string", read_time, cases)


def test_parses_time_of_day_and_fractional_seconds(spark):
    cases = {
        "27/04/2026 09:05:31.250": datetime(2026, 4, 27, 9, 5, 31, 250000),
        "7/4/2026 9:05:31.5": datetime(2026, 4, 7, 9, 5, 31, 500000),
        "27/04/2026 23:59:59": datetime(2026, 4, 27, 23, 59, 59),
    }
    invalid_times = [
        "24:00:00",
        "09:5:31",
        "09:05:60",
        "09:05:31.",
        "09:05:31.2500",
        "09:05:31 ",
    ]
    cases |= {f"27/04/2026 {time_of_day}": None for time_of_day in invalid_times}
    assert_cases(spark, "raw string", read_time, cases | {"": None, None: None})


def test_holding_time_classification_and_rounding(spark):
    hour = timedelta(hours=1)
    day = timedelta(days=1)
    millisecond = timedelta(milliseconds=1)
    trade_types = {
        -day: "Scalp",
        hour: "Scalp",
        hour + millisecond: "Intra-Day",
        day: "Intra-Day",
    }
    trade_types |= {day + millisecond: "Swing", None: "Swing"}
    assert_cases(spark, "held interval day to second", classes.trade_type, trade_types)

    durations_ms = [0, 179, 180, -180, 463_140, 81_859_000, 6_311_390_399_820]
    step = Decimal("0.0001")
    hours = {
        ms * millisecond: (Decimal(ms) / 3_600_000).quantize(step, ROUND_HALF_UP)
        for ms in durations_ms
    }
    assert_cases(
        spark, "held interval day to second", times.rounded_hours, hours | {None: None}
    )


def test_trade_outcome_boundary_cases(spark):
    cases = {
        (50, 10000): "Win",
        (49, 10000): "Breakeven",
        (0, 100): "Loss",
        (0, 0): "Win",
        (-1, -1000): "Win",
        (None, 1): "Loss",
        (5, None): "Breakeven",
    }
    assert_cases(spark, "net int, balance int", classes.trade_outcome, cases)


def test_report_weeks_start_on_sunday_and_never_span_years(spark):
    cases = {
        date(2026, 1, 3): "W01",
        date(2026, 1, 4): "W02",
        date(2027, 1, 1): "W01",
        date(2028, 12, 31): "W54",
        None: None,
    }
    assert_cases(spark, "day date", dates.week_label, cases)


def test_month_and_day_names_are_null_for_null_date(spark):
    assert_cases(
        spark, "day date", dates.month_name, {date(2026, 3, 12): "March", None: None}
    )
    assert_cases(
        spark, "day date", dates.day_name, {date(2026, 3, 12): "Thursday", None: None}
    )


def test_numeric_cell_reject_reasons(spark):
    valid = [
        None,
        "",
        "  ",
        " -1.5 ",
        "+0",
        "0000999999",
        "999999.99994",
        "0." + "9" * 50,
    ]
    overflowing = ["1000000", "999999.99995", "-0999999.99995", "9" * 50]
    non_numeric = ["1e3", "1,204.50", ".5", "5.", "-", "\t1", "1\n", "−1", "NaN"]
    cases = dict.fromkeys(valid) | dict.fromkeys(overflowing, "overflow")
    cases |= dict.fromkeys(non_numeric, "not_a_number")
    assert_cases(
        spark, "raw string", lambda raw: cells.cell_reject_reason(raw, FEE), cases
    )


def test_csv_fields_match_stdlib_reader(spark):
    valid_lines = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",',
        '"",""""',
        'c:\\,"\\"',
        f'"{"x," * 50_000}"',
    ]
    cases = {line: next(csv.reader([line])) for line in valid_lines}
    cases |= dict.fromkeys(['a"b', '"a', '"a" ,b', ' "a"', '"a"b"'])
    assert_cases(spark, "line string", csv_text.split_fields, cases)


def test_rounds_half_away_from_zero(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (29, 200): 0.15,
        (1, 3): 0.33,
        (1, 0): None,
    }
    assert_cases(
        spark, "a int, b int", lambda a, b: ratios.rounded_ratio(a, b, 2), cases
    )
    assert_cases(
        spark,
        "a int, b int",
        lambda a, b: ratios.round_double(ratios.ratio(a / 7, b / 7), 2),
        cases,
    )


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    max_balance = Decimal("9999999999.9999")
    step = Decimal("0.0001")
    pairs = [
        (sign * (max_balance - step * offset), max_balance - step * (offset - 1))
        for sign in (1, -1)
        for offset in (2, 1, 3)
    ]
    pairs += [(Decimal("-99999999999999.9999"), step), (Decimal(0), max_balance)]
    df = spark.createDataFrame(pairs, "amount decimal(22,4), balance decimal(14,4)")
    actual_rows = df.orderBy(ratios.ratio_sort_key(df.amount, df.balance)).collect()
    assert list(map(tuple, actual_rows)) == sorted(
        pairs, key=lambda p: Fraction(p[0]) / Fraction(p[1])
    )
