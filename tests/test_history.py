"""The history of corrected trips: against SQL, and taken in file by file, again and after a stop."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tripmart.plans import history
from tripmart.plans.history_sql import CLEAN_TRIPS_SCD_SQL
from tripmart.sources.storage import fresh_dir

from support import check_against_sql, duck_for, rows_of_spark, sf_dir

SCHEMA = (
    "trip_id bigint, source_file string, line_no bigint, fleet string, VendorID bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, passenger_count double, total_amount double"
)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_matches_sql(spark, name):
    check_against_sql(history.clean_trips_scd(spark, sf_dir(name)), duck_for(sf_dir(name)), CLEAN_TRIPS_SCD_SQL)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up deliveries of a few trips whose values go back and forth, with nulls and NaN."""
    rng = random.Random(6)
    time = lambda hour: None if hour == 9 else dt.datetime(2023, 5, 1, hour)
    rows = []
    for month in (1, 2, 3, 4):
        for line in range(1, 60):
            amount = rng.choice([None, math.nan, 5.0, -5.0])
            rows.append((rng.randint(1, 12), f"green_tripdata_2023-0{month}.parquet", line, "green", 1, time(8), time(rng.choice([8, 9, 10])), None, amount))
    return spark.createDataFrame(rows + rows[:7], SCHEMA)


def expected(rows) -> set[tuple]:
    """``trip_id, version, amount, drop-off, file`` of every version, by going through the deliveries in order."""
    last, out = {}, set()
    rank = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)
    for r in sorted(rows, key=lambda r: (r.source_file, r.line_no, (r.dropoff_datetime is not None, r.dropoff_datetime or 0), rank(r.total_amount))):
        values = (str(r.total_amount), r.dropoff_datetime)
        version, before = last.get(r.trip_id, (0, None))
        if values != before:
            last[r.trip_id] = version + 1, values
            out.add((r.trip_id, version + 1, *values, r.source_file))
    return out


def brief(df) -> list[tuple]:
    return [(r.trip_id, r.version, str(r.total_amount), r.dropoff_ts, r.valid_from_file) for r in df.collect()]


def test_files_one_by_one_again_and_after_a_stop(spark, deliveries):
    want = expected(deliveries.collect())
    at_once, by_turns = (fresh_dir(spark, name) for name in ("at-once", "by-turns"))
    history.take_in(spark, deliveries, at_once)
    for month in (1, 2, 2, 3, 4, 1):
        name = f"green_tripdata_2023-0{month}.parquet"
        if month == 3:
            # A run that stopped after it wrote versions and before it noted the file as taken.
            stray = history.stored_versions(spark, by_turns).withColumn("version", F.col("version") + 100).withColumn("valid_from_file", F.lit(name))
            stray.write.mode("append").partitionBy("valid_from_file").parquet(f"{by_turns}/versions")
        history.take_in(spark, deliveries, by_turns, [name])
    histories = [history.trip_history(spark, table) for table in (at_once, by_turns)]
    assert set(brief(histories[0])) == want and len(brief(histories[0])) == len(want)
    assert sorted(map(str, rows_of_spark(histories[0]))) == sorted(map(str, rows_of_spark(histories[1])))
    current = histories[1].where("is_current").groupBy("trip_id").count().collect()
    assert {r["count"] for r in current} == {1} and len(current) == len({w[0] for w in want})


def test_an_earlier_file_is_refused(spark, deliveries):
    table = fresh_dir(spark, "refused")
    history.take_in(spark, deliveries, table, ["green_tripdata_2023-02.parquet"])
    with pytest.raises(ValueError, match="2023-01"):
        history.take_in(spark, deliveries, table, ["green_tripdata_2023-01.parquet"])


def test_nothing_taken_yet(spark):
    assert history.trip_history(spark, fresh_dir(spark, "nothing")).collect() == []
