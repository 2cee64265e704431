"""Date and timestamp expressions. Business dates are in UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date, time

from cofferlake.functions.expressions import date_literal

# Sentinel values used instead of null for open-ended validity intervals.
MIN_TIMESTAMP = "TIMESTAMP '1900-01-01 00:00:00Z'"
MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 00:00:00Z'"
MAX_DATE = "DATE '9999-12-31'"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month, which identifies the month."""
    return f"trunc({date_expr}, 'month')"


def utc_month(timestamp: str) -> str:
    return month_start(utc_date(timestamp))


def timestamp_in_zone(date_expr: str, local_time: time, time_zone: str = "UTC") -> str:
    """Build a timestamp from a date and a local time in ``time_zone``."""
    return (
        f"make_timestamp_ltz(year({date_expr}), month({date_expr}), day({date_expr}), "
        f"{local_time.hour}, {local_time.minute}, {local_time.second}, '{time_zone}')"
    )


def cast_in_utc(value: str, source_type: str, target_type: str) -> str:
    """Cast a value, using midnight UTC as the day boundary between dates and timestamps."""
    conversions = {
        ("DATE", "TIMESTAMP"): timestamp_in_zone(value, time()),
        ("TIMESTAMP", "DATE"): utc_date(value),
    }
    return conversions.get(
        (source_type.upper(), target_type.upper()), f"CAST({value} AS {target_type})"
    )


def subtract_minutes(timestamp: str, minutes: int) -> str:
    """Subtract elapsed minutes. Unlike interval arithmetic, this is unaffected by daylight saving."""
    return f"timestamp_micros(unix_micros({timestamp}) - {minutes * 60_000_000}L)"


def next_weekday(date_expr: str) -> str:
    """Return the next weekday (Monday to Friday), without accounting for holidays."""
    return f"date_add({date_expr}, CASE weekday({date_expr}) WHEN 4 THEN 3 WHEN 5 THEN 2 ELSE 1 END)"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"


def is_complete_month(month: str, as_of: date) -> str:
    """Check whether a month ended before the as-of date."""
    return f"last_day({month}) < {date_literal(as_of)}"


def date_range(start_date: str, end_date: str) -> str:
    """Return all dates in an inclusive range, or null if it is empty (where ``sequence`` would count down)."""
    return f"IF({start_date} <= {end_date}, sequence({start_date}, {end_date}), NULL)"


def month_range(start_date: str, end_date: str) -> str:
    """Return all months that overlap an inclusive date range, or null if the range is empty."""
    offsets = f"sequence(0, {calendar_months_between(start_date, end_date)})"
    return f"IF({start_date} <= {end_date}, transform({offsets}, n -> add_months({month_start(start_date)}, n)), NULL)"


def period_index(date_expr: str, period_ends: Sequence[date]) -> str:
    """Return the zero-based index of a date's period. The period after the last end date is open-ended."""
    return (
        "("
        + " + ".join(
            ["0", *(f"int({date_expr} > {date_literal(end)})" for end in period_ends)]
        )
        + ")"
    )


def is_valid_on(record: str, date_expr: str) -> str:
    """Check whether a date is in a struct's inclusive business validity range. A null end date is open-ended."""
    return f"{record}.valid_from_date <= {date_expr} AND ({record}.valid_to_date >= {date_expr}) IS NOT FALSE"
