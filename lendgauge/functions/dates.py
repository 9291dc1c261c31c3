"""Date arithmetic expressions that are independent of the session time zone."""

from datetime import date

from lendgauge.functions.arithmetic import rounded_ratio

SECONDS_PER_DAY = 86_400
QUARTER_DAYS_PER_YEAR = 1461


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for the start of `day` in UTC."""
    return f"timestamp_ltz'{day.isoformat()} 00:00:00Z'"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def half_year_start(date_expr: str) -> str:
    """Truncate a date to the start of its half-year (1 January or 1 July)."""
    return f"make_date(year({date_expr}), if(month({date_expr}) > 6, 7, 1), 1)"


def month_number(date_expr: str) -> str:
    """Return a month index that increases by one with each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def completed_years(start: str, end: str) -> str:
    """Count years from `start` to `end`, truncated toward zero. In non-leap years, 29 February counts as 1 March."""

    def to_yyyymmdd(date_expr: str) -> str:
        return (
            f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"
        )

    return f"int(({to_yyyymmdd(end)} - {to_yyyymmdd(start)}) div 10000)"


def elapsed_years(start: str, end: str) -> str:
    """Return the calendar difference in years to one decimal place, using 365.25-day years and 30-day months."""
    month_borrow = f"int(day({end}) < day({start}))"
    months = f"({month_number(end)} - {month_number(start)} - {month_borrow})"
    days = f"pmod({months}, 12) * 30 + day({end}) - day({start}) + {month_borrow} * day(last_day({start}))"
    return rounded_ratio(
        f"floor({months} / 12) * {QUARTER_DAYS_PER_YEAR} + ({days}) * 4",
        QUARTER_DAYS_PER_YEAR,
        1,
    )
