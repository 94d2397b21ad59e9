"""Table-writing jobs: results against DuckDB, reruns, partial runs and the merge law."""

from __future__ import annotations

import tempfile

import pytest

from tripmart.functions.conform import CLEAN_COLUMNS
from tripmart.plans import refresh as R
from tripmart.plans import refresh_sql as Q
from tripmart.plans.layers import clean_rows, union_all, with_pickup_month
from tripmart.sources.feeds import FLEETS, file_name, in_files, read_feed
from tripmart.sources.storage import RunStore

from support import assert_same_rows, check_against_sql, duck_for, rows_of_spark, sf_dir


@pytest.fixture(scope="module")
def sf():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck_for(sf)


def scratch():
    return tempfile.mkdtemp(prefix="tripmart-test-")


def test_full_refresh_counts(spark, sf, con):
    check_against_sql(R.full_refresh_run(spark, sf), con, Q.FULL_REFRESH_RUN_SQL)


def test_full_refresh_rerun_and_stopped_run(spark, sf):
    root = scratch()
    first = sorted(rows_of_spark(R.table_counts(R.full_refresh(spark, sf, root))))
    # A run that stops after writing some tables publishes nothing.
    stopped = RunStore(spark, root)
    stopped.write("clean_trips", spark.range(3))
    assert sorted(rows_of_spark(R.table_counts(RunStore(spark, root)))) == first
    again = sorted(rows_of_spark(R.table_counts(R.full_refresh(spark, sf, root))))
    assert again == first


def test_partitioned_write(spark, sf, con):
    out = scratch()
    manifest = R.partitioned_clean_write(spark, sf, out)
    check_against_sql(manifest, con, Q.PARTITIONED_CLEAN_WRITE_SQL)
    back = R.read_clean_table(spark, out)
    assert back.dtypes == [("vendor_id", "int"), ("pickup_ts", "timestamp_ntz"), ("dropoff_ts", "timestamp_ntz"),
                           ("passenger_count", "int"), ("total_amount", "double"), ("fleet", "string"),
                           ("pickup_month", "int")]
    n1 = back.count()
    R.partitioned_clean_write(spark, sf, out)
    assert R.read_clean_table(spark, out).count() == n1


def test_partitioned_write_keeps_other_partitions(spark, sf):
    out = scratch()
    full = R.partitioned_clean_write(spark, sf, out)
    total = sum(r.row_count for r in full.collect())
    # Rewrite only yellow month 1: other partitions stay, yellow-1 is replaced, not appended.
    from tripmart.plans.layers import clean_trips

    part = clean_trips(spark, sf, publish=False).where("fleet = 'yellow' AND pickup_month = 1")
    R.write_clean_partitions(part, out)
    assert R.read_clean_table(spark, out).count() == total


def test_incremental_merge_matches_batch(spark, sf, con):
    check_against_sql(R.incremental_month_merge(spark, sf), con, Q.INCREMENTAL_MONTH_MERGE_SQL)


def test_incremental_merge_rerun_and_law(spark, sf):
    table = scratch()
    R.incremental_month_merge(spark, sf, month=3, table_dir=table)
    n = R.read_clean_table(spark, table).count()
    R.merge_month(spark, sf, table, 3)  # rerun of the same month adds nothing
    assert R.read_clean_table(spark, table).count() == n
    batch = union_all(
        [
            with_pickup_month(
                clean_rows(read_feed(spark, sf, f).where(in_files([file_name(f, 2023, m) for m in (1, 2, 3)])), f)
            ).select(*CLEAN_COLUMNS)
            for f in FLEETS
        ]
    )
    assert_same_rows(rows_of_spark(batch), rows_of_spark(R.read_clean_table(spark, table)))


def test_backfill(spark, sf, con):
    check_against_sql(R.monthly_revenue_backfill(spark, sf), con, Q.MONTHLY_REVENUE_BACKFILL_SQL)
    mart = scratch()
    R.monthly_revenue_backfill(spark, sf, mart)
    again = R.monthly_revenue_backfill(spark, sf, mart)
    check_against_sql(again, con, Q.MONTHLY_REVENUE_BACKFILL_SQL)


def _made_up_feeds(spark, root, drop_pickup_of=None, skip=()):
    """Small feed tables made up for the test, in the feeds' own layouts."""
    import datetime as dt

    from tripmart.sources.feeds import FEED_SCHEMAS

    t0, t1 = dt.datetime(2023, 5, 2, 8), dt.datetime(2023, 5, 2, 8, 30)
    rows = {
        "yellow": [(1, t0, t1, 1.0, 1.0, 1.0, "N", 1, 2, 1, 10.0, 1.0, 0.0, 12.0, 2.5, 0.0, "yellow_tripdata_2023-05.parquet")],
        "green": [(2, t0, t1, "N", 1.0, 1, 2, 1.0, 1.0, 9.0, 0.0, None, 10.0, 1.0, 1.0, 0.0, "green_tripdata_2023-05.parquet")],
        "fhv": [("B00001", t0, t1, 1.0, 2.0, None, None, "fhv_tripdata_2023-05.parquet")],
        "fhvhv": [("HV0003", "B10001", t0, None, t0, t1, 1, 2, 1.0, 1800, 10.0, 0.0, 8.0, "N", "N", "fhvhv_tripdata_2023-05.parquet")],
    }
    for fleet, data in rows.items():
        if fleet in skip:
            continue
        df = spark.createDataFrame(data, FEED_SCHEMAS[fleet])
        if fleet == drop_pickup_of:
            df = df.drop("pickup_datetime", "lpep_pickup_datetime", "tpep_pickup_datetime")
        df.write.parquet(f"{root}/{fleet}_trips.parquet")
    return root


def test_refresh_fails_naming_the_feed_without_pickup(spark):
    from tripmart.sources.feeds import MissingColumnError

    data = _made_up_feeds(spark, scratch(), drop_pickup_of="fhvhv")
    with pytest.raises(MissingColumnError, match="fhvhv"):
        R.full_refresh(spark, data, scratch())


def test_refresh_leaves_out_a_missing_feed_only_when_allowed(spark):
    data, root = _made_up_feeds(spark, scratch(), skip=("green",)), scratch()
    with pytest.raises(FileNotFoundError, match="green"):
        R.full_refresh(spark, data, root)
    assert R.RunStore(spark, root).latest_committed() is None
    counts = {r.table_name: r.row_count for r in R.table_counts(R.full_refresh(spark, data, scratch(), allow_missing=True)).collect()}
    assert "raw_green" not in counts
    assert counts["raw_yellow"] == 1 and counts["trip_facts"] == 1 and counts["quality_audit"] == 4
