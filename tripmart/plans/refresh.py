"""Jobs that write tables: the full refresh of every layer, a partitioned clean table,
incremental merges of newly landed months, and the backfill of the revenue mart.

All of them are safe to rerun. The full refresh publishes a run only when every table of
it is written (see ``RunStore``); the partitioned writes replace whole partitions with
Spark's dynamic partition overwrite; the merge is an anti-join on all six trip columns, so
a repeated or re-delivered trip, or a rerun after a stop, adds nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tripmart.functions.conform import CLEAN_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from tripmart.operators.quality import audit_counts
from tripmart.plans.layers import (
    clean_rows,
    clean_trips_from_raw,
    facts_from_clean,
    passengers_by_hour,
    raw_layer,
    revenue_by_month,
    tagged_period_rows,
    union_all,
    with_pickup_month,
)
from tripmart.operators.quality import is_valid
from tripmart.sources.feeds import (
    DEFAULT_PERIOD,
    FLEETS,
    SOURCE_FILE,
    Period,
    file_name,
    in_files,
    read_feed,
    time_columns,
)
from tripmart.sources.storage import RunStore, fresh_dir, read_if_written

log = logging.getLogger(__name__)

CLEAN_SCHEMA = StructType(TRIP_SCHEMA.fields + [StructField("pickup_month", IntegerType())])


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_written(spark, path) is not None


# ---------------------------------------------------------------- full refresh

def full_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str,
    period: Period = DEFAULT_PERIOD,
    revenue_fleet: str = "yellow",
    passenger_month: int = 5,
    fleets: tuple[str, ...] = FLEETS,
    allow_missing: bool = False,
) -> RunStore:
    """Run raw load, audit, clean table, facts and both marts, each written as a table of one
    run, and publish the run. Each layer reads the previous layer's written table.

    A run without the feed of one of ``fleets`` is only published with ``allow_missing``."""
    store = RunStore(spark, root)
    raw = raw_layer(spark, data_dir, period, fleets)
    missing = sorted(set(fleets) - set(raw))
    if missing and not allow_missing:
        raise FileNotFoundError(f"no feed of {', '.join(missing)} under {data_dir}")
    written_raw: dict[str, DataFrame] = {}
    for fleet, df in raw.items():
        store.write(f"raw_{fleet}", df)
        written_raw[fleet] = spark.read.parquet(store.table_path(f"raw_{fleet}"))
    store.write("quality_audit", audit_counts(tagged_period_rows(written_raw, period), TRIP_COLUMNS, fleets))
    store.write("clean_trips", clean_trips_from_raw(written_raw, period), partition_by=("fleet", "pickup_month"))
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(store.table_path("clean_trips"))
    store.write("trip_facts", facts_from_clean(clean))
    facts = spark.read.parquet(store.table_path("trip_facts"))
    store.write("monthly_revenue", revenue_by_month(facts.where(F.col("fleet") == revenue_fleet)))
    store.write("hourly_passengers", passengers_by_hour(facts.where(F.col("pickup_month") == passenger_month)))
    store.commit()
    return store


REFRESH_TABLES = ("raw_yellow", "raw_green", "raw_fhv", "raw_fhvhv", "quality_audit", "clean_trips",
                  "trip_facts", "monthly_revenue", "hourly_passengers")


def table_counts(store: RunStore, names: tuple[str, ...] = REFRESH_TABLES) -> DataFrame:
    """Rows of each table of the newest committed run."""
    run = store.latest_committed()
    parts = []
    for name in names:
        df = read_if_written(store.spark, store.table_path(name, run))
        if df is None:  # a fleet without a feed has no raw table
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(parts)


def full_refresh_run(spark: SparkSession, data_dir: str, root: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The whole job from raw feeds to marts; returns the row count of every written table."""
    store = full_refresh(spark, data_dir, root or fresh_dir(spark, "refresh"), period)
    return table_counts(store)


# ---------------------------------------------------------------- partitioned clean table

def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A clean table folder partitioned by fleet and month, with the contract's types."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_clean_partitions(clean: DataFrame, path: str) -> DataFrame:
    """Write clean trips partitioned by fleet and month, replacing only the partitions this
    write produces, and return its manifest (rows per written partition), which replaces the last one."""
    spark = clean.sparkSession
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    manifest_path = f"{path.rstrip('/')}/_manifest"
    try:
        (
            clean.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("fleet", "pickup_month")
            .parquet(path)
        )
        clean.groupBy("fleet", "pickup_month").agg(F.count(F.lit(1)).alias("row_count")).coalesce(1).write.mode("overwrite").parquet(
            manifest_path
        )
    finally:
        clean.unpersist()
    return spark.read.parquet(manifest_path).select("fleet", "pickup_month", "row_count")


def partitioned_clean_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the clean trip table as Parquet partitioned by fleet and pickup month."""
    clean = clean_trips_from_raw(raw_layer(spark, data_dir, period), period)
    return write_clean_partitions(clean, out_dir or fresh_dir(spark, "clean-partitions"))


# ---------------------------------------------------------------- incremental merge

def _merge_log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_merged_files"


def _data_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/data"


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = _merge_log_path(table_dir)
    return spark.read.parquet(path) if _exists(spark, path) else None


def _touched_months(spark: SparkSession, data_dir: str, files: dict[str, str], period: Period) -> DataFrame:
    """Distinct (fleet, pickup month) of the valid rows in the given files of each fleet."""
    parts = []
    for fleet, name in files.items():
        raw = read_feed(spark, data_dir, fleet).where(in_files([name]))
        pu, do = time_columns(raw, fleet)
        pickup, dropoff = F.col(pu).try_cast("timestamp_ntz"), F.col(do).try_cast("timestamp_ntz")
        parts.append(
            raw.where(is_valid(pickup, dropoff, period)).select(F.lit(fleet).alias("fleet"), F.month(pickup).alias("pickup_month"))
        )
    return union_all(parts).distinct()


def merge_month(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    month: int,
    fleets: tuple[str, ...] = FLEETS,
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Upsert the clean trips of one file month into the persisted clean table.

    New rows are cleaned as one batch (conform, rules, deduplication), then anti-joined with
    the table on all six trip columns (NULL equal to NULL) plus fleet and month, reading only
    the table's partitions for the fleets and months the new files bring. Files already in the
    merge log are skipped; the log is written after the data, so a stop in between makes the
    rerun merge the same files again, which adds nothing."""
    done_df = merged_files(spark, table_dir)
    wanted = {fleet: file_name(fleet, period.year, month) for fleet in fleets}
    if done_df is not None:
        done = {r[SOURCE_FILE] for r in done_df.where(in_files(list(wanted.values()))).select(SOURCE_FILE).collect()}
        wanted = {f: n for f, n in wanted.items() if n not in done}
    if not wanted:
        log.info("month %s already merged into %s", month, table_dir)
        return
    batch = union_all(
        [
            with_pickup_month(clean_rows(read_feed(spark, data_dir, fleet).where(in_files([name])), fleet, period))
            for fleet, name in wanted.items()
        ]
    ).select(*CLEAN_COLUMNS)
    data_path = _data_path(table_dir)
    if _exists(spark, data_path):
        # The pickup months the new files bring (read from two pushed-down columns of those
        # files, a set bounded by fleets times months) restrict the stored table to the
        # partitions the batch can match, so the anti-join reads only those.
        touched = [(r.fleet, r.pickup_month) for r in _touched_months(spark, data_dir, wanted, period).collect()]
        existing = read_clean_table(spark, data_path)
        if touched:
            keep = reduce(
                lambda a, b: a | b,
                [(F.col("fleet") == f) & (F.col("pickup_month") == m) for f, m in touched],
            )
            existing = existing.where(keep)
        cond = [batch["fleet"] == existing["fleet"], batch["pickup_month"] == existing["pickup_month"]]
        cond += [batch[c].eqNullSafe(existing[c]) for c in TRIP_COLUMNS if c != "fleet"]
        batch = batch.join(existing, cond, "left_anti")
    batch.write.mode("append").partitionBy("fleet", "pickup_month").parquet(data_path)
    record = spark.createDataFrame([(n,) for n in wanted.values()], f"{SOURCE_FILE} string").withColumn(
        "merged_at", F.current_timestamp()
    )
    record.write.mode("append").parquet(_merge_log_path(table_dir))


def incremental_month_merge(
    spark: SparkSession, data_dir: str, month: int = 6, table_dir: str | None = None, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Merge the landed months 1 to ``month`` one at a time into a persisted clean table and
    return the table."""
    table_dir = table_dir or fresh_dir(spark, "clean-merge")
    for m in range(1, month + 1):
        merge_month(spark, data_dir, table_dir, m, FLEETS, period)
    return read_clean_table(spark, _data_path(table_dir))


# ---------------------------------------------------------------- revenue backfill

def backfill_revenue(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str,
    landed_months: tuple[int, ...],
    new_months: tuple[int, ...],
    fleet: str = "yellow",
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Recompute the revenue mart for the pickup months that newly landed files touch, from
    all files landed so far, and replace only those months' partitions."""
    feed = read_feed(spark, data_dir, fleet)
    landed = feed.where(in_files([file_name(fleet, period.year, m) for m in landed_months]))
    fresh = feed.where(in_files([file_name(fleet, period.year, m) for m in new_months]))
    touched = with_pickup_month(clean_rows(fresh, fleet, period)).select("pickup_month").distinct()
    facts = facts_from_clean(with_pickup_month(clean_rows(landed, fleet, period)))
    mart = revenue_by_month(facts.join(touched, "pickup_month", "left_semi"))
    (
        mart.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month")
        .parquet(mart_dir)
    )


def read_revenue_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    schema = "avg_total_amount double, total_trips bigint, pickup_month int"
    return spark.read.schema(schema).parquet(mart_dir).select("pickup_month", "avg_total_amount", "total_trips").orderBy(
        "pickup_month"
    )


def monthly_revenue_backfill(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    file_months: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Land the yellow files in order, backfilling the months each one touches, and return
    the final mart, which equals one run over all the files."""
    mart_dir = mart_dir or fresh_dir(spark, "revenue-backfill")
    for i, m in enumerate(file_months):
        backfill_revenue(spark, data_dir, mart_dir, file_months[: i + 1], (m,), "yellow", period)
    return read_revenue_mart(spark, mart_dir)
