"""Parse lookback periods in price provider notation: ``5d``, ``6mo``, ``5y``, ``ytd``."""

import calendar
import re
from datetime import date, timedelta

_DAYS_PER_UNIT = {"d": 1, "wk": 7}
_MONTHS_PER_UNIT = {"mo": 1, "y": 12}


def months_before(end: date, months: int) -> date:
    """Subtract ``months`` from ``end``, clamping to the last day of the resulting month."""
    year, month = divmod(end.year * 12 + end.month - 1 - months, 12)
    return date(year, month + 1, min(end.day, calendar.monthrange(year, month + 1)[1]))


def period_start(period: str, end: date) -> date | None:
    """Return the first calendar day of the period ending on ``end``, or None for ``max``."""
    if period == "max":
        return None
    if period == "ytd":
        return date(end.year, 1, 1)
    match = re.fullmatch(r"([0-9]+)(d|wk|mo|y)", period)
    if not match:
        raise ValueError(
            f"{period!r} is not a period such as 5d, 2wk, 6mo, 5y, ytd or max"
        )
    count, unit = int(match[1]), match[2]
    if unit in _DAYS_PER_UNIT:
        return end - timedelta(days=count * _DAYS_PER_UNIT[unit])
    return months_before(end, count * _MONTHS_PER_UNIT[unit])
