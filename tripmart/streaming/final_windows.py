"""Zone demand in fifteen-minute windows with bounded state: windows become final and are then forgotten.

One watermark covers all feeds: the latest counted pickup so far, less the time that rows may be
late. When it passes the end of a window, the window is published as final and its trips leave the
state. Rows of final windows that still arrive are dropped, so a final window never changes.

Each micro-batch takes the next landed file of every feed, so the feeds must land month by month. It
writes the open trips to one of two places by turns, then its final windows, and last a record of
its watermark. Readers follow the newest record and a batch that runs again writes the same
things over, so stops and restarts never count a trip twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.quality import is_valid, ntz_literal
from tripmart.plans.layers import union_all
from tripmart.plans.trips import zone_id
from tripmart.sources.feeds import DEFAULT_PERIOD, SOURCE_FILE, Period, time_columns, zone_columns
from tripmart.sources.storage import read_if_written
from tripmart.streaming.exact import batch_path, row_key
from tripmart.streaming.jobs import file_stream

WINDOW_SCHEMA = "pu_location_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, trips BIGINT"
TRIP_SCHEMA = "fleet STRING, key_a BIGINT, key_b BIGINT, pu_location_id BIGINT, pickup_ts TIMESTAMP_NTZ"
MARK_SCHEMA = "last_pickup TIMESTAMP_NTZ, batch_id BIGINT"


class FinalWindowStream:
    """Keeps the windows of one output folder current; ``late_days`` is how late a row may be."""

    def __init__(self, out_root: str, late_days: int = 45, minutes: int = 15, period: Period = DEFAULT_PERIOD):
        self.out = out_root.rstrip("/")
        self.late = dt.timedelta(days=late_days)
        self.minutes = minutes
        self.period = period

    def counted(self, spark: SparkSession, landing: str, fleet: str) -> DataFrame:
        """The valid rows of a feed, each with a key of 128 bits made from every column but the file's name."""
        raw = file_stream(spark, landing, fleet)
        pickup, dropoff = (F.col(c) for c in time_columns(raw, fleet))
        columns = [c for c in raw.columns if c != SOURCE_FILE]
        zone = zone_id(raw, zone_columns(raw)[0]).alias("pu_location_id")
        return raw.where(is_valid(pickup, dropoff, self.period)).select(F.lit(fleet).alias("fleet"), *row_key(columns), zone, pickup.alias("pickup_ts"))

    def last_mark(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, dt.datetime | None]:
        """The newest finished batch, or the newest before one, and the latest pickup counted up to it."""
        marks = read_if_written(spark, f"{self.out}/marks", MARK_SCHEMA)
        if marks is None:
            return None, None
        if before is not None:
            marks = marks.where(F.col("batch_id") < before)
        return tuple(marks.agg(F.max("batch_id"), F.max("last_pickup")).first())

    def open_trips(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The trips of windows that were still open after a batch."""
        found = None if batch_id is None else read_if_written(spark, f"{self.out}/open/{batch_id % 2}", TRIP_SCHEMA)
        return spark.createDataFrame([], TRIP_SCHEMA) if found is None else found

    def _windows(self, trips: DataFrame) -> DataFrame:
        window = F.window("pickup_ts", f"{self.minutes} minutes").alias("w")
        counts = trips.where("pu_location_id IS NOT NULL").groupBy("pu_location_id", window).agg(F.count(F.lit(1)).alias("trips"))
        return counts.select("pu_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")

    def _is_open(self, last_pickup: dt.datetime | None):
        """Whether a trip's window ends after the watermark."""
        if last_pickup is None:
            return F.lit(True)
        ends = F.window("pickup_ts", f"{self.minutes} minutes")["end"]
        return ends > ntz_literal(last_pickup - self.late)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, last_pickup = self.last_mark(spark, batch_id)
        batch = batch.persist()
        try:
            newest = batch.agg(F.max("pickup_ts")).first()[0]
            reached = max((t for t in (last_pickup, newest) if t is not None), default=None)
            on_time = batch.withColumn("on_time", self._is_open(last_pickup)).where("on_time").drop("on_time")
            trips = self.open_trips(spark, before).unionByName(on_time).dropDuplicates(["fleet", "key_a", "key_b"])
            trips = trips.withColumn("open", self._is_open(reached)).persist()
            trips.where("open").drop("open").write.mode("overwrite").parquet(f"{self.out}/open/{batch_id % 2}")
            self._windows(trips.where("NOT open")).write.mode("overwrite").parquet(batch_path(f"{self.out}/final", batch_id))
            trips.unpersist()
            mark = spark.createDataFrame([(reached,)], "last_pickup TIMESTAMP_NTZ")
            mark.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{self.out}/marks", batch_id))
        finally:
            batch.unpersist()

    def run(self, spark: SparkSession, landing: str, checkpoint: str, fleets: tuple[str, ...] = ("yellow", "green", "fhvhv")) -> None:
        """Take in all landed files that earlier runs have not."""
        query = (
            union_all([self.counted(spark, landing, fleet) for fleet in fleets])
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def windows(self, spark: SparkSession) -> DataFrame:
        """All windows so far: ``pu_location_id, window_start, window_end, trips, is_final``."""
        newest, _ = self.last_mark(spark)
        still_open = self._windows(self.open_trips(spark, newest)).withColumn("is_final", F.lit(False))
        final = read_if_written(spark, f"{self.out}/final", f"{WINDOW_SCHEMA}, batch_id BIGINT")
        if final is None or newest is None:
            return still_open
        final = final.where(F.col("batch_id") <= newest).drop("batch_id").withColumn("is_final", F.lit(True))
        return final.unionByName(still_open)
