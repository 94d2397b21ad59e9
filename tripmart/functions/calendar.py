"""Scalar column expressions: calendar parts, durations, zone ids and report labels.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Timestamps are TIMESTAMP_NTZ wall-clock values, so hours and dates never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels of the monthly revenue report, for months 1 to 5 (Portuguese abbreviations).
MONTH_LABELS: tuple[str, ...] = ("Jan", "Fev", "Mar", "Abr", "Mai")

# Day periods of the hourly report as (first hour, name), each running up to the next one:
# 0-5 Madrugada, 6-11 Manhã (precomposed ã), 12-17 Tarde, 18-23 Noite.
DAY_PERIODS: tuple[tuple[int, str], ...] = ((0, "Madrugada"), (6, "Manhã"), (12, "Tarde"), (18, "Noite"))


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as DOUBLE (negative when end is earlier).

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval computed on wall-clock
    values, so, unlike casting to a zoned timestamp, no daylight-saving shift can creep in."""
    interval = col_(end) - col_(start)
    return interval.cast("interval second").cast("decimal(24,6)").cast("double")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour holding ``ts``, as TIMESTAMP_NTZ."""
    t = col_(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col_(ts)) + 1).cast("int")


def whole_id(c: Column | str) -> Column:
    """A zone id as BIGINT when it is a whole number, else NULL (NULL, NaN and fractions)."""
    c = col_(c)
    return F.when((c % 1) == 0, c.try_cast("bigint"))


def month_label(month: Column | str, labels: tuple[str, ...] = MONTH_LABELS) -> Column:
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), col_(month))


def money_label(amount: Column | str) -> Column:
    return F.format_string("$%.2f", col_(amount))


def hour_label(hour: Column | str) -> Column:
    return F.format_string("%02dh", col_(hour))


def day_period(hour: Column | str, periods: tuple[tuple[int, str], ...] = DAY_PERIODS) -> Column:
    """Name of the half-open hour band holding ``hour``."""
    h = col_(hour)
    expr = None
    bounds = [start for start, _ in periods][1:] + [24]
    for (start, name), end in zip(periods, bounds):
        cond = (h >= start) & (h < end)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def round2(c: Column | str) -> Column:
    """Half-up rounding to two decimals."""
    return F.round(col_(c), 2)
