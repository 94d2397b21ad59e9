"""Landed trip feeds: one Parquet table per fleet, each in its fleet's own schema.

A feed table holds the rows of every monthly file delivered for that fleet; the
``source_file`` column names the file a row came in (``{fleet}_tripdata_YYYY-MM.parquet``).
Selecting files is therefore a filter on ``source_file`` that Spark pushes into the
Parquet scan, so unwanted files cost no decoding at any scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FLEETS: tuple[str, ...] = ("yellow", "green", "fhv", "fhvhv")
METER_FLEETS: tuple[str, ...] = ("yellow", "green")

# Accepted source names of the two trip time columns, matched ignoring case.
PICKUP_ALIASES: tuple[str, ...] = ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")
DROPOFF_ALIASES: tuple[str, ...] = ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime")

# Source names of the pickup and drop-off zone ids, matched ignoring case.
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"

SOURCE_FILE = "source_file"

# Declared schemas of the landed feeds (Spark DDL), used where files are read as a stream.
FEED_SCHEMAS: dict[str, str] = {
    "yellow": (
        "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "passenger_count DOUBLE, trip_distance DOUBLE, RatecodeID DOUBLE, store_and_fwd_flag STRING, "
        "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, tip_amount DOUBLE, "
        "tolls_amount DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE, Airport_fee DOUBLE, "
        "source_file STRING"
    ),
    "green": (
        "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
        "store_and_fwd_flag STRING, RatecodeID DOUBLE, PULocationID BIGINT, DOLocationID BIGINT, "
        "passenger_count DOUBLE, trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE, ehail_fee DOUBLE, "
        "total_amount DOUBLE, payment_type DOUBLE, trip_type DOUBLE, congestion_surcharge DOUBLE, source_file STRING"
    ),
    "fhv": (
        "dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
        "PUlocationID DOUBLE, DOlocationID DOUBLE, SR_Flag DOUBLE, Affiliated_base_number STRING, source_file STRING"
    ),
    "fhvhv": (
        "hvfhs_license_num STRING, dispatching_base_num STRING, request_datetime TIMESTAMP_NTZ, "
        "on_scene_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
        "PULocationID BIGINT, DOLocationID BIGINT, trip_miles DOUBLE, trip_time BIGINT, base_passenger_fare DOUBLE, "
        "tips DOUBLE, driver_pay DOUBLE, shared_request_flag STRING, wav_request_flag STRING, source_file STRING"
    ),
}


@dataclass(frozen=True)
class Period:
    """The analysis period: a year, a closed range of pickup months, and the file months
    loaded per fleet for the layered (raw, clean, facts) pipeline."""

    year: int = 2023
    first_month: int = 1
    last_month: int = 5
    file_months: dict[str, tuple[int, ...]] = field(
        default_factory=lambda: {
            "yellow": (1, 2, 3, 4, 5),
            "green": (5,),
            "fhv": (5,),
            "fhvhv": (5,),
        }
    )

    @property
    def months(self) -> tuple[int, ...]:
        return tuple(range(self.first_month, self.last_month + 1))

    def only(self, month: int) -> Period:
        """The period cut to one of its months, so that filters on the pickup reach the scan; the
        whole period for a month outside of it."""
        return replace(self, first_month=month, last_month=month) if month in self.months else self

    def files(self, fleet: str) -> list[str]:
        return [file_name(fleet, self.year, m) for m in self.file_months.get(fleet, ())]


DEFAULT_PERIOD = Period()


class MissingColumnError(ValueError):
    """A feed lacks a column the trip contract requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_table(fleet: str) -> str:
    return f"{fleet}_trips"


def read_feed(spark: SparkSession, data_dir: str, fleet: str) -> DataFrame:
    """All rows of a fleet's feed, with the schema stored in its files."""
    return read_table(spark, data_dir, feed_table(fleet))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def file_name(fleet: str, year: int, month: int) -> str:
    return f"{fleet}_tripdata_{year}-{month:02d}.parquet"


def file_month(col: str = SOURCE_FILE) -> Column:
    """Month number carried in a monthly file name; NULL for a name without one."""
    return F.regexp_extract(F.col(col), r"_\d{4}-(\d{2})\.parquet$", 1).try_cast("int")


def in_files(names: list[str] | tuple[str, ...], col: str = SOURCE_FILE) -> Column:
    return F.col(col).isin(list(names))


def period_rows(df: DataFrame, fleet: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows of the files the period loads for this fleet."""
    return df.where(in_files(period.files(fleet)))


def find_column(columns: list[str], candidates: tuple[str, ...] | list[str]) -> str | None:
    """The stored name of the first candidate present in ``columns``, ignoring case."""
    lowered = {c.lower(): c for c in columns}
    for cand in candidates:
        hit = lowered.get(cand.lower())
        if hit is not None:
            return hit
    return None


def time_columns(df: DataFrame, fleet: str) -> tuple[str, str]:
    """Stored names of the pickup and drop-off columns; the pickup's prefix picks the pair."""
    pickup = find_column(df.columns, PICKUP_ALIASES)
    if pickup is None:
        raise MissingColumnError(
            f"feed {fleet!r} has no pickup column (accepted: {', '.join(PICKUP_ALIASES)})"
        )
    idx = [a.lower() for a in PICKUP_ALIASES].index(pickup.lower())
    preferred = (DROPOFF_ALIASES[idx],) + tuple(a for a in DROPOFF_ALIASES if a != DROPOFF_ALIASES[idx])
    dropoff = find_column(df.columns, preferred)
    if dropoff is None:
        raise MissingColumnError(
            f"feed {fleet!r} has no drop-off column (accepted: {', '.join(DROPOFF_ALIASES)})"
        )
    return pickup, dropoff


def zone_columns(df: DataFrame) -> tuple[str | None, str | None]:
    return find_column(df.columns, (PICKUP_ZONE,)), find_column(df.columns, (DROPOFF_ZONE,))
