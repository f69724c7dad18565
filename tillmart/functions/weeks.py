"""Business week expressions. Weeks run Monday to Sunday and are split at year boundaries.

These are not ISO weeks: week 1 contains 1 January, and a year has 53 or 54 weeks.
"""

from datetime import date

from tillmart.functions.sql import literal
from tillmart.labels import MONTHS


def week_start(day: str) -> str:
    """Return the first day of the business week containing ``day``."""
    return f"greatest(trunc({day}, 'week'), trunc({day}, 'year'))"


def week_end(day: str) -> str:
    """Return the last day of the business week containing ``day``."""
    return f"least(date_add(trunc({day}, 'week'), 6), make_date(year({day}), 12, 31))"


def week_length(start: str) -> str:
    """Return the number of calendar days in the business week beginning on ``start``."""
    return f"(datediff({week_end(start)}, {start}) + 1)"


def week_number(day: str) -> str:
    """Return the business week number, which starts at 1 on 1 January and increments on Mondays."""
    return f"int((dayofyear({day}) - weekday({day}) + 12) div 7)"


def year_week_key(day: str) -> str:
    """Return the key of the business week containing ``day``, such as ``2025_W01``."""
    return (
        f"concat(string(year({day})), '_W', lpad(string({week_number(day)}), 2, '0'))"
    )


def week_columns(start: str) -> dict[str, str]:
    """Return the calendar columns for the business week beginning on ``start``, in schema order."""
    end = week_end(start)
    date_pattern = "'dd/MM/yyyy'"
    return {
        "year_week_key": year_week_key(start),
        "year_label": f"year({start})",
        "week_number": week_number(start),
        "week_key": f"year({start}) * 100 + {week_number(start)}",
        "week_start": start,
        "week_end": end,
        "week_label": (
            f"concat(date_format({start}, {date_pattern}), ' - ', date_format({end}, {date_pattern}))"
        ),
        "n_days": week_length(start),
        "is_partial_week": f"{week_length(start)} < 7",
    }


def weekday_on_or_before(day: str, weekday: int) -> str:
    """Return the latest ``weekday`` (0 is Monday) on or before ``day``, across year boundaries."""
    return f"date_sub({day}, pmod(weekday({day}) - {weekday}, 7))"


def in_years(day: str, first_year: int, last_year: int) -> str:
    """Check that ``day`` is in the given years, using a date range to allow predicate pushdown."""
    return f"{day} BETWEEN {literal(date(first_year, 1, 1))} AND {literal(date(last_year, 12, 31))}"


def month_name(day: str) -> str:
    """Return the Spanish month name of ``day``, regardless of locale."""
    return f"elt(month({day}), {', '.join(map(literal, MONTHS))})"


def month_short_name(day: str) -> str:
    """Return the first three letters of ``month_name``."""
    return f"left({month_name(day)}, 3)"
