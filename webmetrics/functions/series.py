"""Measures of a monthly search-volume series held in an array column.

The series is in month order and its last element is the latest month.
Everything is an array higher-order function, so it runs per row inside
codegen with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_DECIMALS = 3


def latest(v: Column) -> Column:
    """Last point; null for an empty series."""
    return F.try_element_at(v, F.lit(-1))


def nth_last(v: Column, n: int) -> Column:
    """The n-th last point (1 = latest); null when the series is shorter."""
    return F.try_element_at(v, F.lit(-n))


def _sum(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def mean_of_last(v: Column, n: int) -> Column:
    """Mean of the last ``n`` points, or of all when fewer; null when empty."""
    tail = F.slice(v, F.greatest(F.size(v) - n + 1, F.lit(1)), n)
    return F.when(F.size(v) > 0, _sum(tail) / F.size(tail))


def trend_slope(v: Column) -> Column:
    """Least-squares slope of the last three points (of two when only two)."""
    n = F.size(v)
    return (
        F.when(n >= 3, (latest(v) - nth_last(v, 3)).cast("double") / 2.0)
        .when(n == 2, (latest(v) - nth_last(v, 2)).cast("double"))
    )


def trend_coefficient(v: Column) -> Column:
    """Three-month slope over the mean of the whole series, half-even to 3 decimals.

    Null for fewer than two points or a zero mean.
    """
    n = F.size(v)
    mean = F.when(n > 0, _sum(v) / n)
    ratio = F.when((mean != 0) & trend_slope(v).isNotNull(), trend_slope(v) / mean)
    return F.bround(ratio, TREND_DECIMALS)


def calculated_fields(v: Column) -> list[Column]:
    """The calculated trend columns of a keyword metrics row, in output order."""
    return [
        trend_coefficient(v).alias("volume_trend_coef"),
        latest(v).alias("volume"),
        nth_last(v, 2).alias("volume_last_month"),
        nth_last(v, 12).alias("volume_last_year"),
        mean_of_last(v, 3).alias("volume_3monthavg"),
        mean_of_last(v, 6).alias("volume_6monthavg"),
        mean_of_last(v, 12).alias("volume_12monthavg"),
    ]


def month_enum_to_date(year: Column, month_enum: Column) -> Column:
    """Day 15 of the calendar month of a month enum (2 = January .. 13 = December)."""
    return F.when(
        month_enum.between(2, 13), F.try_make_timestamp_ntz(year, month_enum - 1, F.lit(15), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    )


def twelve_months_before(as_of: Column) -> Column:
    """Day 15 of each of the 12 months before the month of ``as_of``, oldest first."""
    first = F.trunc(as_of, "month")
    return F.transform(F.sequence(F.lit(12), F.lit(1), F.lit(-1)), lambda k: F.date_add(F.add_months(first, -k), 14))
