"""Date and time rules for report dimensions.

Report times are zoneless wall-clock values, so nothing here goes through the
session time zone: dates are validated with ``try_to_date`` and times are built
from their digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_HOUR_MINUTE_PATTERN = r"^[0-9]{12}$"
DATE_HOUR_PATTERN = r"^[0-9]{10}$"
DATE_PATTERN = r"^[0-9]{8}$"
YEAR_WEEK_PATTERN = r"^[0-9]{6}$"
CATCH_ALL = "(other)"


def _date_of_digits(digits: Column) -> Column:
    return F.try_to_date(digits, "yyyyMMdd")


def parse_compact_date(value: Column) -> Column:
    """``yyyyMMdd`` as a date; null for any other text or an impossible date."""
    return F.when(value.rlike(DATE_PATTERN), _date_of_digits(value))


def _valid_hour_minute(hh: Column, mm: Column) -> Column:
    return (hh.cast("int") < 24) & (mm.cast("int") < 60)


def parse_date_hour_minute_date(value: Column) -> Column:
    """Date of a 12-digit ``yyyyMMddHHmm`` value; null when it is not a valid time."""
    hh = F.substring(value, 9, 2)
    mm = F.substring(value, 11, 2)
    return F.when(
        value.rlike(DATE_HOUR_MINUTE_PATTERN) & _valid_hour_minute(hh, mm),
        _date_of_digits(F.substring(value, 1, 8)),
    )


def date_of_minute(value: Column) -> Column:
    """Date of any 12-digit value, whatever hour and minute follow it; null for other text."""
    return F.when(value.rlike(DATE_HOUR_MINUTE_PATTERN), _date_of_digits(F.substring(value, 1, 8)))


def time_of_day(value: Column) -> Column:
    """``HH:mm:00`` from a 12-digit ``yyyyMMddHHmm`` or 10-digit ``yyyyMMddHH`` value."""
    hh = F.substring(value, 9, 2)
    mm = F.when(F.length(value) >= 12, F.substring(value, 11, 2)).otherwise(F.lit("00"))
    return F.concat(hh, F.lit(":"), mm, F.lit(":00"))


def date_hour_minute_time(value: Column) -> Column:
    """Zoneless timestamp of a valid ``yyyyMMddHHmm`` value, else null."""
    day = parse_date_hour_minute_date(value)
    return F.when(
        day.isNotNull(),
        F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.substring(value, 9, 2).cast("int"), F.substring(value, 11, 2).cast("int"), F.lit(0),
        ),
    )


def parse_date_hour_date(value: Column) -> Column:
    """Date of a 10-digit ``yyyyMMddHH`` value; null when it is not a valid hour."""
    hh = F.substring(value, 9, 2)
    return F.when(value.rlike(DATE_HOUR_PATTERN) & (hh.cast("int") < 24), _date_of_digits(F.substring(value, 1, 8)))


def parse_year_week(value: Column) -> Column:
    """Monday of week ``ww`` of year ``yyyy`` for a ``yyyyww`` value.

    Week 1 starts on the year's first Monday (these are not ISO weeks).  Week 0
    starts on the last Monday on or before 1 January, which may lie in the year
    before; in a year that begins on a Monday it is the same as week 1.  Values
    that are not six digits or have a week above 53 give null.
    """
    year = F.substring(value, 1, 4).cast("int")
    week = F.substring(value, 5, 2).cast("int")
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    return F.when(
        value.rlike(YEAR_WEEK_PATTERN) & (week <= 53) & (year >= 1),
        F.when(week == 0, F.next_day(F.date_sub(jan1, 7), "Mon")).otherwise(F.date_add(first_monday, (week - 1) * 7)),
    )


def parse_iso_date(value: Column) -> Column:
    """``yyyy-MM-dd`` as a date, null when malformed."""
    return F.try_to_date(value, "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


_ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"


def utc_instant_as_ntz(text: Column) -> Column:
    """``2024-01-02T03:04:05Z`` as a zoneless timestamp of that UTC wall time."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_INSTANT, i)

    return F.when(
        text.rlike(_ISO_INSTANT),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"),
        ),
    )


def hh_mm_ss(ts: Column) -> Column:
    """Time of day of a zoneless timestamp as ``HH:mm:ss``."""
    text = F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))
    return F.when(ts.isNotNull(), text)
