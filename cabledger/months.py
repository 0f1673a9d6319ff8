"""File month helpers. A month is always represented by the date of its first day."""

from datetime import date


def add_months(month: date, count: int) -> date:
    """Return the month ``count`` months after ``month``, or before it if ``count`` is negative."""
    year_offset, month_index = divmod(month.month - 1 + count, 12)
    return date(month.year + year_offset, month_index + 1, 1)


def month_window(num_months: int, year: int, month: int) -> list[date]:
    """Return the ``num_months`` months ending with the given month, newest first."""
    if num_months < 0:
        raise ValueError(f"n_month must not be negative, got {num_months}")
    end_month = date(year, month, 1)
    return [add_months(end_month, -offset) for offset in range(num_months)]
