"""The history of corrected trip records: every version of a trip, kept as a table that new files extend.

The table holds one row for each version, in a partition named by the file that opened it. Taking in
files writes only partitions of their own and then notes the files as taken; partitions of files that
aren't noted are not read. So a file taken again changes nothing, and a run that was stopped leaves
nothing behind that a reader sees. When a version ended follows from the one after it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.conform import TRIP_COLUMNS, TRIP_SCHEMA, conformed_columns
from tripmart.operators.quality import is_valid
from tripmart.sources.feeds import DEFAULT_PERIOD, SOURCE_FILE, Period, in_files, read_table
from tripmart.sources.storage import fresh_dir, read_if_written

log = logging.getLogger(__name__)

VERSION_SCHEMA = "trip_id bigint, version int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields) + ", valid_from_file string"


def conformed_deliveries(deliveries: DataFrame) -> DataFrame:
    """``trip_id, source_file, line_no`` and the six trip columns of every delivered record."""
    measures = [c for c, name in zip(conformed_columns(deliveries, ""), TRIP_COLUMNS) if name != "fleet"]
    return deliveries.select("trip_id", SOURCE_FILE, F.col("line_no").cast("bigint").alias("line_no"), *measures, F.col("fleet").cast("string").alias("fleet"))


def taken_files(spark: SparkSession, table_dir: str) -> list[str]:
    taken = read_if_written(spark, f"{table_dir}/taken", f"{SOURCE_FILE} string")
    return [] if taken is None else sorted({row[0] for row in taken.collect()})


def stored_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The versions that taken files opened; none before the first file."""
    stored = read_if_written(spark, f"{table_dir}/versions", VERSION_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return stored.where(F.col("valid_from_file").isin(taken_files(spark, table_dir)))


def new_versions(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions that ``deliveries`` (conformed) open after the stored ``versions`` of their trips.

    Deliveries of a trip follow each other by file, line and values; one that differs from the one
    before it, null and NaN being equal to themselves, opens a version."""
    last = versions.join(deliveries.select("trip_id").distinct(), "trip_id", "left_semi").groupBy("trip_id")
    last = last.agg(F.max_by(F.struct(*TRIP_COLUMNS), "version").alias("values"), F.max("version").alias("version"))
    known = last.select("trip_id", "version", F.lit("").alias(SOURCE_FILE), F.lit(None).cast("bigint").alias("line_no"), "values.*")
    rows = deliveries.withColumn("version", F.lit(None).cast("int")).unionByName(known)
    # The last stored version stands before all deliveries.
    trip = Window.partitionBy("trip_id").orderBy(F.col("version").isNull(), SOURCE_FILE, "line_no", *TRIP_COLUMNS)
    values = F.struct(*TRIP_COLUMNS)
    rows = rows.withColumn("opens", F.col("version").isNull() & ~F.lag(values).over(trip).eqNullSafe(values))
    number = F.coalesce(F.max("version").over(trip), F.lit(0)) + F.sum(F.col("opens").cast("int")).over(trip)
    return rows.withColumn("number", number.cast("int")).where("opens").select("trip_id", F.col("number").alias("version"), *TRIP_COLUMNS, F.col(SOURCE_FILE).alias("valid_from_file"))


def take_in(spark: SparkSession, deliveries: DataFrame, table_dir: str, files: list[str] | None = None) -> None:
    """Extend the history in ``table_dir`` by the ``files`` of ``deliveries``, all of them if left out.

    Files taken before are passed over. A fleet's files must come in the order of their names,
    at once or one by one, since later versions build on earlier ones."""
    taken = taken_files(spark, table_dir)
    if files is None:
        files = [row[0] for row in deliveries.select(SOURCE_FILE).where(f"{SOURCE_FILE} IS NOT NULL").distinct().collect()]
    fresh = sorted(set(files) - set(taken))
    if not fresh:
        log.info("nothing new for %s", table_dir)
        return
    newest = {name.split("_")[0]: name for name in taken}
    late = [name for name in fresh if name < newest.get(name.split("_")[0], "")]
    if late:
        raise ValueError(f"{late} come before files already taken into {table_dir}")
    opened = new_versions(conformed_deliveries(deliveries.where(in_files(fresh))), stored_versions(spark, table_dir))
    opened.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("valid_from_file").parquet(f"{table_dir}/versions")
    spark.createDataFrame([(name,) for name in fresh], f"{SOURCE_FILE} string").coalesce(1).write.mode("append").parquet(f"{table_dir}/taken")


def trip_history(spark: SparkSession, table_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every version of every trip, with the files that opened and ended it and whether it passes the quality rules."""
    following = F.lead("valid_from_file").over(Window.partitionBy("trip_id").orderBy("version"))
    return stored_versions(spark, table_dir).withColumn("valid_to_file", following).select(
        "trip_id", "version", *TRIP_COLUMNS, "valid_from_file", "valid_to_file", F.col("valid_to_file").isNull().alias("is_current"),
        F.coalesce(is_valid(F.col("pickup_ts"), F.col("dropoff_ts"), period), F.lit(False)).alias("is_valid"),
    )


def clean_trips_scd(spark: SparkSession, data_dir: str, table_dir: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Take all delivered files into the history of trips and return it, one row per version."""
    table_dir = table_dir or fresh_dir(spark, "trip-history")
    take_in(spark, read_table(spark, data_dir, "trip_deliveries"), table_dir)
    return trip_history(spark, table_dir, period)
