"""Date parameter parsing and SQL date arithmetic."""

from datetime import date

_REFERENCE_MONDAY = "DATE'1970-01-05'"


def parse_day(day: date | str | None) -> date | None:
    """Parse an ISO date string. Dates and None pass through; any other string raises ``ValueError``."""
    if day is None or isinstance(day, date):
        return day
    try:
        return date.fromisoformat(day)
    except ValueError:
        raise ValueError(
            f"day must be an ISO date such as 2025-04-01, not {day!r}"
        ) from None


def date_literal(day: date | str) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{parse_day(day).isoformat()}'"


def in_date_range(
    column: str, first_day: date | str | None, last_day: date | str | None
) -> str:
    """Return a SQL predicate for an inclusive date range. A bound of None is omitted."""
    bounds = {">=": first_day, "<=": last_day}
    predicates = [
        f"{column} {operator} {date_literal(day)}"
        for operator, day in bounds.items()
        if day is not None
    ]
    return " AND ".join(predicates) or "true"


def week_start(day: str) -> str:
    """Return a SQL expression for the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def weekdays_between(start: str, end: str) -> str:
    """Return a SQL expression counting weekdays (Monday to Friday) in ``(start, end]``; 0 if ``end <= start``."""

    def cumulative_weekdays(day: str) -> str:
        return f"(5 * floor(datediff({day}, {_REFERENCE_MONDAY}) / 7) + least(weekday({day}), 4))"

    return (
        f"int(greatest({cumulative_weekdays(end)} - {cumulative_weekdays(start)}, 0))"
    )
