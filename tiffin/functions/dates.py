"""Date expressions.

Raw feeds send dates as text. A value is a date only when, trimmed of surrounding white
space, it is written ``YYYY-MM-DD`` (four digits, hyphen, two digits, hyphen, two digits)
and names a real calendar day. ``2021-9-4``, ``19/08/2021`` and ``2021-02-30`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.text import strip_whitespace

# The only accepted spelling of a date in raw feeds: ISO calendar date, zero padded.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(raw: Column) -> Column:
    """The DATE a raw text value names, or NULL when it is not a strict ISO calendar date.

    ``try_to_date`` rejects impossible days such as 30 February without raising under
    ANSI mode; the pattern check rejects unpadded or reordered spellings that the
    lenient parser would otherwise accept.
    """
    trimmed = strip_whitespace(raw)
    return F.when(
        trimmed.rlike(ISO_DATE_PATTERN), F.try_to_date(trimmed, "yyyy-MM-dd")
    )


def is_acceptable_date(raw: Column) -> Column:
    """True when a raw date is NULL (allowed) or parses as a strict ISO date."""
    return raw.isNull() | parse_iso_date(raw).isNotNull()


def same_day_months_later(day: Column, months: int) -> Column:
    """The same calendar day ``months`` months later; a missing day becomes the month end.

    ``add_months`` keeps the day of month and clamps it to the target month's length,
    so 2020-02-29 plus 12 months is 2021-02-28.
    """
    return F.add_months(day, months)


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when ``later`` is earlier)."""
    return F.datediff(later, earlier)
