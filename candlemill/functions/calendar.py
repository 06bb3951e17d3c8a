"""The trading calendar and UTC time handling.

Business days are Monday to Friday, excluding observed US federal holidays. This differs from an exchange calendar:
Good Friday is a business day, while Columbus Day and Veterans Day are not. The calendar is a predicate on the date
itself, so no job needs a calendar table or a join to apply it.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from candlemill.functions.formulas import comma_separated

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

NOW_UTC = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"


class Holiday(NamedTuple):
    """A holiday on a fixed date or, if `weekday` is given, on the first such weekday on or after that date."""

    name: str
    month: int
    day: int
    weekday: int | None = None
    first_year: int = 1


# The US federal holidays.
HOLIDAYS = (
    Holiday("New Year's Day", 1, 1),
    Holiday("Martin Luther King Jr. Day", 1, 15, MONDAY, first_year=1986),
    Holiday("Washington's Birthday", 2, 15, MONDAY),
    Holiday("Memorial Day", 5, 25, MONDAY),
    Holiday("Juneteenth", 6, 19, first_year=2021),
    Holiday("Independence Day", 7, 4),
    Holiday("Labor Day", 9, 1, MONDAY),
    Holiday("Columbus Day", 10, 8, MONDAY),
    Holiday("Veterans Day", 11, 11),
    Holiday("Thanksgiving Day", 11, 22, THURSDAY),
    Holiday("Christmas Day", 12, 25),
)


def _get_observed_dates(holiday: Holiday) -> list[tuple[date, int]]:
    """Return the seven (date, weekday) pairs on which a holiday can be observed. The year is a placeholder."""
    nominal_date = date(2001, holiday.month, holiday.day)
    if holiday.weekday is not None:
        return [
            (nominal_date + timedelta(offset), holiday.weekday) for offset in range(7)
        ]
    shifted_dates = [
        (nominal_date - timedelta(1), FRIDAY),
        (nominal_date + timedelta(1), MONDAY),
    ]
    return [
        (nominal_date, weekday) for weekday in range(MONDAY, FRIDAY + 1)
    ] + shifted_dates


def is_business_day(day: str) -> str:
    """Build a business-day predicate on `day`. Month, day and weekday are encoded as MMDDW for a single lookup."""
    first_year_entries = comma_separated(
        f"{observed_date.month * 1000 + observed_date.day * 10 + weekday}, {holiday.first_year}"
        for holiday in HOLIDAYS
        for observed_date, weekday in _get_observed_dates(holiday)
    )
    holiday_first_year = f"map({first_year_entries})[month({day}) * 1000 + day({day}) * 10 + weekday({day})]"
    return f"if(weekday({day}) > {FRIDAY} OR {holiday_first_year} <= year({day}), false, true)"


def business_days(start: str, end: str) -> str:
    """Build the array of business days from `start` to `end` inclusive; empty if `end` is before `start`."""
    days = (
        f"filter(sequence({start}, {end}), each_day -> {is_business_day('each_day')})"
    )
    return f"if({start} <= {end}, {days}, array())"


def to_utc(local_timestamp: str, offset_minutes: str) -> str:
    """Convert a local timestamp to UTC. A null offset is treated as UTC."""
    return f"({local_timestamp} - coalesce({offset_minutes}, 0) * INTERVAL '1' MINUTE)"


def day_start(timestamp: str) -> str:
    return f"cast(date({timestamp}) AS timestamp_ntz)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this does not depend on the session time zone."""
    return f"({day_start(timestamp)} + hour({timestamp}) * INTERVAL '1' HOUR)"


def is_midnight(timestamp: str) -> str:
    return f"({timestamp} = {day_start(timestamp)})"


def format_utc_midnight(day: str) -> str:
    """Format a date as an ISO 8601 timestamp at midnight UTC."""
    return f"concat(string({day}), 'T00:00:00Z')"


def format_month(day: str) -> str:
    return f"left(string({day}), 7)"
