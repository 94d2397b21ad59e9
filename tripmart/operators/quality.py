"""Ordered quality rules, deduplication and the rejection audit.

A row is charged to the first rule it fails: ``null_pickup``, ``wrong_year``,
``wrong_month``, ``bad_duration``. The audit is computed in one pass: rows are tagged with
their reason, collapsed to (fleet, reason, conformed columns) with a multiplicity (a
partial, map-side combined aggregation, so even a very hot group of copies shrinks before
the shuffle), then folded per fleet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.feeds import DEFAULT_PERIOD, FLEETS, Period

RULES: tuple[str, ...] = ("null_pickup", "wrong_year", "wrong_month", "bad_duration")
AUDIT_COLUMNS: tuple[str, ...] = ("fleet", "raw_rows") + RULES + ("duplicates", "clean_rows")


def reject_reason(pickup: Column, dropoff: Column, period: Period = DEFAULT_PERIOD) -> Column:
    """Name of the first rule the row fails, or NULL when it passes all four."""
    month = F.month(pickup)
    return (
        F.when(pickup.isNull(), F.lit("null_pickup"))
        .when(F.year(pickup) != period.year, F.lit("wrong_year"))
        .when((month < period.first_month) | (month > period.last_month), F.lit("wrong_month"))
        .when(dropoff.isNull() | ~(dropoff > pickup), F.lit("bad_duration"))
    )


def period_bounds(period: Period = DEFAULT_PERIOD) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(period.year, period.first_month, 1)
    if period.last_month == 12:
        end = dt.datetime(period.year + 1, 1, 1)
    else:
        end = dt.datetime(period.year, period.last_month + 1, 1)
    return start, end


def is_valid(pickup: Column, dropoff: Column, period: Period = DEFAULT_PERIOD) -> Column:
    """All four rules as one conjunction. The pickup rule is a plain range on the timestamp,
    which Parquet can use for pushdown, and equals the year and month rules."""
    start, end = period_bounds(period)
    return (
        pickup.isNotNull()
        & (pickup >= ntz_literal(start))
        & (pickup < ntz_literal(end))
        & dropoff.isNotNull()
        & (dropoff > pickup)
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def audit_counts(tagged: DataFrame, trip_columns: tuple[str, ...], fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Seven counts per fleet from rows carrying ``fleet``, ``reject_reason`` and the conformed
    ``trip_columns``. Every fleet in ``fleets`` gets a row, with zeros when it has no rows."""
    spark = tagged.sparkSession
    masked = tagged.select(
        "fleet",
        "reject_reason",
        *[F.when(F.col("reject_reason").isNull(), F.col(c)).alias(c) for c in trip_columns if c != "fleet"],
    )
    groups = masked.groupBy(*masked.columns).agg(F.count(F.lit(1)).alias("n"))
    clean = F.col("reject_reason").isNull()
    sums = [F.sum("n").alias("raw_rows")]
    sums += [F.sum(F.when(F.col("reject_reason") == r, F.col("n")).otherwise(0)).alias(r) for r in RULES]
    sums += [
        F.sum(F.when(clean, F.col("n") - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.when(clean, 1).otherwise(0)).alias("clean_rows"),
    ]
    per_fleet = groups.groupBy("fleet").agg(*sums)
    names = fleet_frame(spark, fleets)
    out = names.join(per_fleet, "fleet", "left")
    return out.select(
        "fleet", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COLUMNS[1:]]
    )


def fleet_frame(spark: SparkSession, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """A tiny frame naming the fleets, used to make every fleet appear in a report."""
    return spark.createDataFrame([(f,) for f in fleets], "fleet string")
