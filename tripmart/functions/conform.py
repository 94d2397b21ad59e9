"""The conformed trip contract and the expressions that map a raw feed onto it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from tripmart.sources.feeds import MissingColumnError, find_column, time_columns

# The six conformed trip columns, in order, with their Spark types.
TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", IntegerType()),
        StructField("pickup_ts", TimestampNTZType()),
        StructField("dropoff_ts", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("total_amount", DoubleType()),
        StructField("fleet", StringType()),
    ]
)
TRIP_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRIP_SCHEMA.fields)
CLEAN_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + ("pickup_month",)

# Source names of the optional measures, matched ignoring case; absent ones become NULL.
OPTIONAL_SOURCES: dict[str, str] = {
    "vendor_id": "VendorID",
    "passenger_count": "passenger_count",
    "total_amount": "total_amount",
}


def source_map(df: DataFrame, fleet: str) -> dict[str, str | None]:
    """Which stored column fills each canonical column (None when the feed lacks it)."""
    pickup, dropoff = time_columns(df, fleet)
    out: dict[str, str | None] = {
        "vendor_id": find_column(df.columns, (OPTIONAL_SOURCES["vendor_id"],)),
        "pickup_ts": pickup,
        "dropoff_ts": dropoff,
        "passenger_count": find_column(df.columns, (OPTIONAL_SOURCES["passenger_count"],)),
        "total_amount": find_column(df.columns, (OPTIONAL_SOURCES["total_amount"],)),
    }
    return out


def to_int(col: Column) -> Column:
    """Truncate toward zero; NaN and values outside the INT range become NULL."""
    return col.try_cast("int")


def conformed_columns(df: DataFrame, fleet: str) -> list[Column]:
    sources = source_map(df, fleet)
    cols: list[Column] = []
    for fld in TRIP_SCHEMA.fields:
        if fld.name == "fleet":
            cols.append(F.lit(fleet).alias("fleet"))
            continue
        src = sources[fld.name]
        if src is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        elif isinstance(fld.dataType, IntegerType):
            cols.append(to_int(F.col(src)).alias(fld.name))
        else:
            cols.append(F.col(src).try_cast(fld.dataType).alias(fld.name))
    return cols


def conform(df: DataFrame, fleet: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a raw feed onto the six trip columns, plus any ``keep`` columns as stored."""
    return df.select(*conformed_columns(df, fleet), *[F.col(k) for k in keep])


def check_contract(df: DataFrame, fleet: str, columns: tuple[str, ...] = TRIP_COLUMNS) -> DataFrame:
    """Fail when a cleaned feed's columns or types differ from the trip contract."""
    expected = [(f.name, f.dataType) for f in TRIP_SCHEMA.fields if f.name in columns]
    actual = [(f.name, f.dataType) for f in df.schema.fields if f.name in columns]
    names = [f.name for f in df.schema.fields]
    if actual != expected or len(names) != len(set(names)) or set(names) - set(columns) - {"pickup_month"}:
        raise MissingColumnError(
            f"cleaned feed {fleet!r} does not match the trip contract: "
            f"expected {expected}, got {[(f.name, f.dataType) for f in df.schema.fields]}"
        )
    return df
