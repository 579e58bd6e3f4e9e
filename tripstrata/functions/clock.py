"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

Trip timestamps are compared and subtracted as recorded. ``date_format``, ``date_trunc`` and
``timestampdiff`` would first convert them to the session time zone, which shifts timestamps that
fall in a daylight saving gap. These functions are independent of time zone and locale.
"""

from collections.abc import Collection
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.predicates import any_of

MAX_DAY_RANGES = 64

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, which, unlike local time, never shifts backward."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def epoch_day(timestamp_col: str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's date."""
    return F.expr(f"unix_date(date({timestamp_col}))")


def in_day_ranges(timestamp_col: str, epoch_days: Collection[int]) -> Column:
    """Match timestamps on the given epoch days, using ranges that support Parquet predicate pushdown.

    If there are more than ``MAX_DAY_RANGES`` ranges, those separated by the smallest gaps are
    merged, so the predicate also matches the days in those gaps.
    """
    sorted_days = sorted(epoch_days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    )
    bounds = [
        *sorted_days[:1],
        *(bound for gap in largest_gaps for bound in gap),
        *sorted_days[-1:],
    ]
    day_start_sql = "CAST(date_from_unix_date({}) AS TIMESTAMP_NTZ)".format
    return any_of(
        F.expr(
            f"{timestamp_col} >= {day_start_sql(first_day)} AND {timestamp_col} < {day_start_sql(last_day + 1)}"
        )
        for first_day, last_day in zip(bounds[::2], bounds[1::2], strict=True)
    )


def date_key(timestamp_col: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.expr(
        f"year({timestamp_col}) * 10000 + month({timestamp_col}) * 100 + day({timestamp_col})"
    )


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def month_key(timestamp_col: str) -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.expr(f"year({timestamp_col}) * 100 + month({timestamp_col})")


def month_label(timestamp_col: str | Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring_index(F.to_date(timestamp_col).cast("string"), "-", 2)


def month_index(timestamp_col: str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.expr(f"year({timestamp_col}) * 12 + month({timestamp_col})")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional number of minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", timestamp_col)


def window_start_micros(micros: Column, seconds: int) -> Column:
    """Round ``micros`` down to the start of its tumbling window of length ``seconds``."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
