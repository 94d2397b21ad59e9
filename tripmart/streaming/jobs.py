"""Structured Streaming jobs over landed monthly trip files.

Each feed is read as a file stream from ``<landing>/<fleet>/`` with its declared schema, one
file per micro-batch in landing (modification-time) order. Progress lives in a checkpoint
folder per job, so a stopped job resumes where it stopped: Spark's file sink and the
per-batch folders of ``exact`` make every file count exactly once, however often the job is
restarted.

The jobs run with an ``availableNow`` trigger (process everything landed, then stop); the
same definitions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.calendar import seconds_between
from tripmart.functions.conform import CLEAN_COLUMNS, TRIP_COLUMNS, conform
from tripmart.operators.quality import AUDIT_COLUMNS, RULES, fleet_frame, is_valid, reject_reason
from tripmart.plans.layers import facts_from_clean, union_all, with_pickup_month
from tripmart.plans.trips import zone_id
from tripmart.sources.feeds import DEFAULT_PERIOD, FEED_SCHEMAS, FLEETS, SOURCE_FILE, Period, time_columns, zone_columns
from tripmart.sources.storage import read_if_written
from tripmart.streaming.exact import new_rows, read_batches, row_key, write_batch

CLEAN_STORE_SCHEMA = (
    "vendor_id INT, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ, passenger_count INT, total_amount DOUBLE, "
    "batch_id BIGINT, fleet STRING, pickup_month INT"
)
QUARANTINE_STORE_SCHEMA = (
    "vendor_id INT, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ, passenger_count INT, total_amount DOUBLE, "
    "fleet STRING, source_file STRING, reject_reason STRING, batch_id BIGINT"
)
AUDIT_STORE_SCHEMA = "fleet STRING, " + ", ".join(f"{c} BIGINT" for c in AUDIT_COLUMNS[1:]) + ", batch_id BIGINT"
REVENUE_STORE_SCHEMA = "fleet STRING, pickup_month INT, amount_sum DOUBLE, trips BIGINT, batch_id BIGINT"
WINDOW_STORE_SCHEMA = (
    "pu_location_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, trips BIGINT, fleet STRING, batch_id BIGINT"
)

SEEN_STORE_SCHEMA = "key_a BIGINT, key_b BIGINT, batch_id BIGINT, pickup_month INT"


def _batches_or_empty(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All rows of a store; none where nothing has been written yet."""
    found = read_batches(spark, store, schema)
    return spark.createDataFrame([], schema) if found is None else found


def file_stream(spark: SparkSession, landing: str, fleet: str, files_per_batch: int = 1) -> DataFrame:
    """A feed's landed files as a stream, with the feed's declared schema. A landed file may
    be a single Parquet file or a folder of part files."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[fleet])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing.rstrip('/')}/{fleet}")
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started together (one per feed, each with its own checkpoint)."""
    for q in queries:
        _run(q)


# ---------------------------------------------------------------- raw ingest

def run_raw_ingest(
    spark: SparkSession, landing: str, raw_root: str, checkpoint_root: str, fleets: tuple[str, ...] = FLEETS
) -> None:
    """Append every landed file, whole and once, to one raw table per fleet."""
    queries = [
        file_stream(spark, landing, fleet)
        .writeStream.format("parquet")
        .option("path", f"{raw_root}/raw_{fleet}")
        .option("checkpointLocation", f"{checkpoint_root}/raw_{fleet}")
        .trigger(availableNow=True)
        .start()
        for fleet in fleets
    ]
    _run_all(queries)


def raw_ingest_report(spark: SparkSession, raw_root: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Rows per fleet and source file in the raw tables."""
    parts = []
    for fleet in fleets:
        df = read_if_written(spark, f"{raw_root}/raw_{fleet}", FEED_SCHEMAS[fleet])
        if df is None:  # a fleet without landed files has no raw table
            continue
        parts.append(
            df.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(fleet).alias("fleet"), SOURCE_FILE, "rows")
        )
    return union_all(parts)


# ---------------------------------------------------------------- clean trips, audit, quarantine

def _tagged_stream(spark: SparkSession, landing: str, fleets: tuple[str, ...], period: Period) -> DataFrame:
    parts = []
    for fleet in fleets:
        raw = file_stream(spark, landing, fleet)
        conformed = conform(raw, fleet, keep=(SOURCE_FILE,))
        parts.append(
            conformed.withColumn("reject_reason", reject_reason(F.col("pickup_ts"), F.col("dropoff_ts"), period))
        )
    return union_all(parts)


class CleanStream:
    """Keeps the clean trip table, the quarantine and the running audit current."""

    def __init__(self, out_root: str, period: Period = DEFAULT_PERIOD):
        self.out = out_root.rstrip("/")
        self.period = period

    @property
    def clean_store(self) -> str:
        return f"{self.out}/clean_trips"

    @property
    def quarantine_store(self) -> str:
        return f"{self.out}/quarantine"

    @property
    def audit_store(self) -> str:
        return f"{self.out}/audit"

    @property
    def revenue_store(self) -> str:
        return f"{self.out}/revenue"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: quarantine rejected rows, keep trips new to the stream, and
        write this batch's audit and revenue deltas, each to its own batch folder."""
        batch = batch.persist()
        try:
            rejected = batch.where(F.col("reject_reason").isNotNull())
            write_batch(rejected, self.quarantine_store, batch_id)
            passed = with_pickup_month(batch.where(F.col("reject_reason").isNull()).select(*TRIP_COLUMNS))
            fresh = new_rows(
                passed,
                self.clean_store,
                batch_id,
                key=list(CLEAN_COLUMNS),
                equal_keys=["fleet", "pickup_month"],
                schema=CLEAN_STORE_SCHEMA,
            ).persist()
            write_batch(fresh, self.clean_store, batch_id, partition_by=("fleet", "pickup_month"))
            counts = batch.groupBy("fleet").agg(
                F.count(F.lit(1)).alias("raw_rows"),
                *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in RULES],
                F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("passed"),
            )
            kept = fresh.groupBy("fleet").agg(F.count(F.lit(1)).alias("clean_rows"))
            delta = counts.join(kept, "fleet", "left").select(
                "fleet",
                "raw_rows",
                *RULES,
                (F.col("passed") - F.coalesce("clean_rows", F.lit(0))).alias("duplicates"),
                F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
            )
            write_batch(delta, self.audit_store, batch_id)
            facts = facts_from_clean(fresh)
            revenue = facts.groupBy("fleet", "pickup_month").agg(
                F.sum("total_amount").alias("amount_sum"), F.count(F.lit(1)).alias("trips")
            )
            write_batch(revenue, self.revenue_store, batch_id)
            fresh.unpersist()
        finally:
            batch.unpersist()

    def run(self, spark: SparkSession, landing: str, checkpoint: str, fleets: tuple[str, ...] = FLEETS) -> None:
        q = (
            _tagged_stream(spark, landing, fleets, self.period)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        _run(q)

    # readers of the published tables

    def clean_trips(self, spark: SparkSession) -> DataFrame:
        return _batches_or_empty(spark, self.clean_store, CLEAN_STORE_SCHEMA).select(*CLEAN_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return _batches_or_empty(spark, self.quarantine_store, QUARANTINE_STORE_SCHEMA)

    def audit(self, spark: SparkSession, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
        deltas = _batches_or_empty(spark, self.audit_store, AUDIT_STORE_SCHEMA)
        totals = deltas.groupBy("fleet").agg(*[F.sum(c).alias(c) for c in AUDIT_COLUMNS[1:]])
        out = fleet_frame(spark, fleets).join(totals, "fleet", "left")
        return out.select("fleet", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COLUMNS[1:]])

    def monthly_revenue(self, spark: SparkSession, fleet: str = "yellow") -> DataFrame:
        deltas = _batches_or_empty(spark, self.revenue_store, REVENUE_STORE_SCHEMA).where(F.col("fleet") == fleet)
        return (
            deltas.groupBy("pickup_month")
            .agg(
                F.round(F.sum("amount_sum") / F.sum("trips"), 2).alias("avg_total_amount"),
                F.sum("trips").cast("bigint").alias("total_trips"),
            )
            .orderBy("pickup_month")
        )


# ---------------------------------------------------------------- zone demand windows

class ZoneWindowStream:
    """Pickups per zone in fifteen-minute windows over valid, never-seen-before trips.

    Of the trips seen, only keys of 128 bits made from all their columns are kept and compared."""

    def __init__(self, out_root: str, minutes: int = 15, period: Period = DEFAULT_PERIOD):
        self.out = out_root.rstrip("/")
        self.minutes = minutes
        self.period = period

    def seen_store(self, fleet: str) -> str:
        return f"{self.out}/seen_{fleet}"

    @property
    def window_store(self) -> str:
        return f"{self.out}/windows"

    def processor(self, fleet: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            pu, do = time_columns(batch, fleet)
            valid = batch.where(is_valid(F.col(pu), F.col(do), self.period))
            keys = row_key([c for c in batch.columns if c != SOURCE_FILE])
            zone = zone_id(batch, zone_columns(batch)[0]).alias("pu_location_id")
            rows = valid.select(*keys, F.month(pu).alias("pickup_month"), zone, F.col(pu).alias("pickup_ts"))
            key = ["pickup_month", "key_a", "key_b"]
            fresh = new_rows(rows, self.seen_store(fleet), batch_id, key, key, SEEN_STORE_SCHEMA).persist()
            write_batch(fresh.select(*key), self.seen_store(fleet), batch_id, partition_by=("pickup_month",))
            trips = fresh.where(F.col("pu_location_id").isNotNull())
            w = F.window("pickup_ts", f"{self.minutes} minutes")
            counts = trips.groupBy(F.col("pu_location_id"), w.alias("w")).agg(F.count(F.lit(1)).alias("trips"))
            write_batch(
                counts.select("pu_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"),
                f"{self.window_store}/fleet={fleet}",
                batch_id,
            )
            fresh.unpersist()

        return process

    def run(self, spark: SparkSession, landing: str, checkpoint_root: str, fleets: tuple[str, ...]) -> None:
        queries = [
            file_stream(spark, landing, fleet)
            .writeStream.foreachBatch(self.processor(fleet))
            .option("checkpointLocation", f"{checkpoint_root}/{fleet}")
            .trigger(availableNow=True)
            .start()
            for fleet in fleets
        ]
        _run_all(queries)

    def windows(self, spark: SparkSession) -> DataFrame:
        deltas = _batches_or_empty(spark, self.window_store, WINDOW_STORE_SCHEMA)
        return deltas.groupBy("pu_location_id", "window_start", "window_end").agg(F.sum("trips").cast("bigint").alias("trips"))


# ---------------------------------------------------------------- watermarked operators

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def event_time(wall_clock: Column) -> Column:
    """A wall-clock time as an instant at offset zero, whatever the session's time zone."""
    return F.timestamp_seconds(seconds_between(F.expr(EPOCH), wall_clock))


def wall_clock(instant: Column) -> Column:
    """The wall-clock time that ``event_time`` turned into ``instant``."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=F.unix_micros(instant) / F.lit(1_000_000))


def run_hourly_counts_watermark(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint_root: str,
    delay: str = "2 hours",
    fleets: tuple[str, ...] = FLEETS,
    period: Period = DEFAULT_PERIOD,
) -> None:
    """Hourly pickup counts per fleet, each hour emitted once the watermark (latest pickup
    seen minus ``delay``) passes its end; rows arriving behind the watermark are dropped
    (Spark judges lateness against the watermark of the previous micro-batch, so a row is
    dropped from the batch after the one that moved the watermark past it). State holds
    only the hours still open, so it stays small."""
    queries = []
    for fleet in fleets:
        s = file_stream(spark, landing, fleet)
        pu, do = time_columns(s, fleet)
        rows = s.where(is_valid(F.col(pu), F.col(do), period)).select(event_time(F.col(pu)).alias("event_ts"))
        counts = (
            rows.withWatermark("event_ts", delay)
            .groupBy(F.window("event_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(
                F.lit(fleet).alias("fleet"),
                wall_clock(F.col("w.start")).alias("hour_start"),
                "trips",
            )
        )
        queries.append(
            counts.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{out}/fleet_{fleet}")
            .option("checkpointLocation", f"{checkpoint_root}/{fleet}")
            .trigger(availableNow=True)
            .start()
        )
    _run_all(queries)


def run_dedup_within_watermark(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint_root: str,
    delay: str = "45 days",
    fleets: tuple[str, ...] = FLEETS,
) -> None:
    """Drop repeated trip records (equal in every column but the file) whose files are at most
    ``delay`` apart, by default those of the same or the next month. Event time is the month of
    the file, not the pickup, so a trip dated years ahead cannot make later files late. State is
    evicted once the watermark passes; copies in still later files are kept as new rows."""
    queries = []
    for fleet in fleets:
        s = file_stream(spark, landing, fleet)
        pu, do = time_columns(s, fleet)
        body = s.where(F.col(pu).isNotNull()).withColumn("event_ts", F.to_timestamp(F.regexp_extract(SOURCE_FILE, r"(\d{4}-\d{2})\.parquet$", 1), "yyyy-MM"))
        key = [c for c in s.columns if c != SOURCE_FILE]
        deduped = body.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(key)
        trips = deduped.select(
            F.lit(fleet).alias("fleet"),
            F.col(pu).alias("pickup_ts"),
            F.col(do).alias("dropoff_ts"),
            F.col(SOURCE_FILE),
        )
        queries.append(
            trips.writeStream.format("parquet")
            .option("path", f"{out}/fleet_{fleet}")
            .option("checkpointLocation", f"{checkpoint_root}/{fleet}")
            .trigger(availableNow=True)
            .start()
        )
    _run_all(queries)


def read_fleet_outputs(spark: SparkSession, out: str, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    parts = []
    for fleet in fleets:
        df = read_if_written(spark, f"{out}/fleet_{fleet}")
        if df is not None:  # a fleet whose stream emitted nothing has no output yet
            parts.append(df)
    return union_all(parts)
