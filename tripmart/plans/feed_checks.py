"""Checks of the raw feeds before any cleaning: schema conformance, column profiles,
lateness of deliveries, redelivered copies, passenger-count distribution, stacking the
meter feeds despite schema drift, and shifts of values from one monthly file to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType, StructField, StructType

from tripmart.functions.conform import source_map
from tripmart.operators.running import in_ranges, running_totals
from tripmart.sources.feeds import (
    FLEETS,
    METER_FLEETS,
    SOURCE_FILE,
    file_month,
    find_column,
    read_feed,
    time_columns,
)


def _count():
    return F.count(F.lit(1))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- schema conformance

CONFORMANCE_SCHEMA = StructType(
    [
        StructField("fleet", StringType()),
        StructField("canonical_column", StringType()),
        StructField("source_column", StringType()),
        StructField("source_type", StringType()),
        StructField("filled_with_null", BooleanType()),
    ]
)


def schema_conformance_check(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Which stored column fills each canonical trip column, per feed; a feed without a
    pickup or drop-off column is an error naming the feed. Reads only the feeds' schemas."""
    rows = []
    for fleet in fleets:
        df = read_feed(spark, data_dir, fleet)
        for canonical, src in source_map(df, fleet).items():
            stype = df.schema[src].dataType.simpleString() if src else None
            rows.append((fleet, canonical, src, stype, src is None))
    return spark.createDataFrame(rows, CONFORMANCE_SCHEMA)


# ---------------------------------------------------------------- column profile

def raw_feed_profile(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Rows, NULLs, NaNs and exact distinct non-NULL values of every stored column of every
    feed. One aggregation per feed computes all columns at once."""
    parts = []
    for fleet in fleets:
        df = read_feed(spark, data_dir, fleet)
        aggs = [_count().alias("rows")]
        for i, fld in enumerate(df.schema.fields):
            c = F.col(fld.name)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            if isinstance(fld.dataType, (DoubleType, FloatType)):
                aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
        one = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(fld.name).alias("column_name"),
                F.lit(fld.dataType.simpleString()).alias("spark_type"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"nan{i}").alias("nan_count"),
                F.col(f"d{i}").alias("distinct_count"),
            )
            for i, fld in enumerate(df.schema.fields)
        ]
        parts.append(
            one.select(F.lit(fleet).alias("fleet"), "rows", F.explode(F.array(*entries)).alias("e")).select(
                "fleet", "e.column_name", "e.spark_type", "rows", "e.null_count", "e.nan_count", "e.distinct_count"
            )
        )
    return _union(parts)


# ---------------------------------------------------------------- deliveries

def late_arrival_matrix(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS, year: int = 2023) -> DataFrame:
    """Rows each monthly file delivers per pickup year and month, with late and early flags."""
    parts = []
    for fleet in fleets:
        df = read_feed(spark, data_dir, fleet)
        pu, _ = time_columns(df, fleet)
        counts = df.groupBy(
            file_month().alias("file_month"),
            F.year(pu).alias("pickup_year"),
            F.month(pu).alias("pickup_month"),
        ).agg(_count().alias("rows"))
        parts.append(counts.select(F.lit(fleet).alias("fleet"), "*"))
    out = _union(parts)
    ym = F.col("pickup_year") * 12 + F.col("pickup_month")
    file_ym = F.lit(year * 12) + F.col("file_month")
    return out.select(
        "fleet",
        "file_month",
        "pickup_year",
        "pickup_month",
        "rows",
        (ym < file_ym).alias("is_late"),
        (ym > file_ym).alias("is_early"),
    )


def redelivered_duplicates(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Extra copies of trips per fleet, first file and copy file. A trip's first file is the
    smallest file holding it; each other copy is charged to the file it came in.

    Rows are first counted per (trip, file), a map-side combined aggregation, so even a trip
    repeated a huge number of times reaches the window as one row per file."""
    parts = []
    for fleet in fleets:
        df = read_feed(spark, data_dir, fleet)
        trip_cols = [c for c in df.columns if c != SOURCE_FILE]
        per_file = df.groupBy(*trip_cols, SOURCE_FILE).agg(_count().alias("c"))
        w = Window.partitionBy(*trip_cols)
        tagged = per_file.withColumn("first_file", F.min(SOURCE_FILE).over(w))
        extras = tagged.select(
            "first_file",
            F.col(SOURCE_FILE).alias("copy_file"),
            (F.col("c") - F.when(F.col(SOURCE_FILE) == F.col("first_file"), 1).otherwise(0)).alias("extra"),
        ).where(F.col("extra") > 0)
        parts.append(
            extras.groupBy("first_file", "copy_file")
            .agg(F.sum("extra").alias("extra_rows"))
            .select(F.lit(fleet).alias("fleet"), "first_file", "copy_file", "extra_rows")
        )
    return _union(parts)


def passenger_count_distribution(
    spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = METER_FLEETS
) -> DataFrame:
    """Raw passenger counts per meter fleet and file, NULL and NaN each their own group."""
    parts = []
    for fleet in fleets:
        df = read_feed(spark, data_dir, fleet)
        pc = find_column(df.columns, ("passenger_count",))
        counts = df.groupBy(SOURCE_FILE, F.col(pc).cast("double").alias("passenger_count")).agg(_count().alias("rows"))
        parts.append(counts.select(F.lit(fleet).alias("fleet"), "*"))
    out = _union(parts)
    return out.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("fleet", SOURCE_FILE)))


# ---------------------------------------------------------------- drift-tolerant stacking

# Time columns of the meter feeds and the shared names they are stacked under.
METER_TIME_RENAMES: dict[str, str] = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
}


def stack_by_name(frames: dict[str, DataFrame], renames: dict[str, str] | None = None) -> DataFrame:
    """Stack feeds by column name ignoring case: names are renamed then lower-cased, a column
    only some feeds have is NULL elsewhere, and types widen (INT with BIGINT gives BIGINT,
    BIGINT with DOUBLE gives DOUBLE). Adds ``fleet``; ``source_file`` comes last but one."""
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    prepared: list[DataFrame] = []
    order: list[str] = []
    for fleet, df in frames.items():
        cols = []
        for c in df.columns:
            name = renames.get(c.lower(), c).lower()
            cols.append(F.col(c).alias(name))
            if name not in order and name != SOURCE_FILE:
                order.append(name)
        prepared.append(df.select(*cols, F.lit(fleet).alias("fleet")))
    stacked = prepared[0]
    for df in prepared[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    tail = [SOURCE_FILE] if SOURCE_FILE in stacked.columns else []
    return stacked.select(*order, *tail, "fleet")


def stack_drifting_feeds(spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = METER_FLEETS) -> DataFrame:
    """All rows of the yellow and green feeds in one meter-trip table."""
    return stack_by_name({f: read_feed(spark, data_dir, f) for f in fleets}, METER_TIME_RENAMES)


# ---------------------------------------------------------------- drift between files

DRIFT_MEASURES: dict[str, tuple[str, ...]] = {
    "yellow": ("passenger_count", "trip_distance", "total_amount"),
    "green": ("passenger_count", "trip_distance", "total_amount"),
    "fhvhv": ("trip_miles", "base_passenger_fare", "driver_pay"),
}


def value_drift(values: DataFrame) -> DataFrame:
    """How far each measure's distribution moved since the month before, from ``fleet, measure, file_month, value``.

    ``drift`` is the largest gap between the two months' shares of usable values (neither null nor NaN)
    up to any number. Equal values are counted first; the running counts over all values are built
    in parallel ranges, so a measure with very many values is no single task's work."""
    usable = F.when(~F.isnan("value"), F.col("value"))
    key = ["fleet", "measure", "file_month"]
    counts = values.groupBy(*key, usable.alias("value")).agg(_count().alias("n"))
    files = counts.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("value_count"))
    before = files.select("fleet", "measure", (F.col("file_month") + 1).alias("file_month"), F.col("value_count").alias("before_count"))
    files = files.join(before, key).where("value_count > 0 AND before_count > 0")

    counts = counts.where("value IS NOT NULL AND file_month IS NOT NULL")
    # Each count stands on one side of its own month's comparison and on the other of the next month's.
    sides = F.array(*(F.struct((F.col("file_month") + i).alias("file_month"), (F.col("n") * (1 - i)).alias("now"), (F.col("n") * i).alias("earlier")) for i in (0, 1)))
    sides = counts.select("fleet", "measure", "value", F.inline(sides)).groupBy(*key, "value").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    reached = running_totals(in_ranges(sides, *key, "value"), key, ["value"], {"upto_now": F.col("now"), "upto_earlier": F.col("earlier")})
    gap = F.abs(F.col("upto_now") / F.col("value_count") - F.col("upto_earlier") / F.col("before_count"))
    return reached.join(files, key).groupBy(*key, "value_count", "rows").agg(F.max(gap).alias("drift")).select(
        *key, "value_count", (1 - F.col("value_count") / F.col("rows")).alias("missing_share"), "drift"
    )


def landed_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of distances, fares and passenger counts of every monthly file against the month before."""
    parts = []
    for fleet, measures in DRIFT_MEASURES.items():
        pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        parts.append(read_feed(spark, data_dir, fleet).select(F.lit(fleet).alias("fleet"), file_month().alias("file_month"), F.inline(pairs)))
    return value_drift(_union(parts))
