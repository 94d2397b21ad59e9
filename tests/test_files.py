"""Landed files with drifting schemas, damaged and missing files (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tripmart.plans.layers import clean_trips_from_raw, raw_file_report
from tripmart.sources.feeds import Period
from tripmart.sources.feeds import FEED_SCHEMAS
from tripmart.sources.files import landed_files_load, load_files, load_landed_feeds

T = dt.datetime


def write(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(path)
    return path


def test_type_and_column_drift(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    a = write(spark, [(1, 2.0, 1.5)], "VendorID bigint, passenger_count double, fee double", f"{root}/a.parquet")
    b = write(spark, [(2, 3, 2.5, "x")], "VendorID int, passenger_count bigint, Fee double, extra string", f"{root}/b.parquet")
    loaded = load_files(spark, [a, b])
    df = loaded.frame
    types = dict(df.dtypes)
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double"
    assert [c.lower() for c in df.columns].count("fee") == 1
    rows = {r.VendorID: r for r in df.collect()}
    assert rows[1].extra is None and rows[2].fee == 2.5
    assert df.count() == 2


def test_corrupt_and_missing_files_are_reported(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    good = write(spark, [(1,)], "VendorID bigint", f"{root}/good.parquet")
    junk = os.path.join(root, "junk.parquet")
    with open(junk, "wb") as fh:
        fh.write(b"not a parquet file, made up for the test")
    missing = os.path.join(root, "absent.parquet")
    loaded = load_files(spark, [good, junk, missing])
    assert loaded.frame.count() == 1
    assert loaded.skipped == {junk: "unreadable", missing: "missing"}
    assert loaded.read == [good]


def damage(path: str) -> None:
    """Overwrites bytes of the data in every part file of ``path`` and removes the local checksum of the
    whole file; the footers stay, so the files still open."""
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(f"{path}/{name}", "r+b") as part:
                part.seek(-8, os.SEEK_END)
                footer = int.from_bytes(part.read(4), "little") + 8
                size = part.seek(0, os.SEEK_END) - footer
                part.seek(size // 3)
                part.write(b"\xff" * (size // 3))
            if name.startswith("part-00000"):
                os.remove(f"{path}/.{name}.crc")


def test_a_file_damaged_within_its_data_adds_no_rows(spark):
    # Made-up files, one of them deliberately corrupted.
    root = tempfile.mkdtemp(prefix="damaged-")
    ddl = "VendorID bigint, note string"
    paths = [write(spark, [(i, f"{f}-{i}") for i in range(5000)], ddl, f"{root}/f {f}.parquet") for f in range(3)]
    damage(paths[1])
    # A folder of two parts, one of which doesn't open.
    paths.append(write(spark, [(1, "3")], ddl, f"{root}/f 3.parquet"))
    with open(f"{paths[3]}/part-junk.parquet", "wb") as part:
        part.write(b"made up for the test")
    empty = write(spark, [], ddl, f"{root}/none.parquet")
    load = load_files(spark, [*paths, empty])
    assert load.skipped == {paths[1]: "unreadable", paths[3]: "unreadable"}
    assert load.rows == {paths[0]: 5000, paths[2]: 5000, empty: 0}
    assert {(r.note[0], r.n) for r in load.frame.groupBy("note").count().selectExpr("left(note, 1) note", "count").groupBy("note").sum().toDF("note", "n").collect()} == {("0", 5000), ("2", 5000)}


def test_every_wanted_file_is_accounted_for(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    row = (T(2023, 5, 1, 1), T(2023, 5, 1, 2))
    ddl = "pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz"
    for fleet, months in (("yellow", (1, 3, 4, 5, 6)), ("fhv", (5,)), ("fhvhv", (5,))):
        for m in months:
            write(spark, [row] * (1000 * m), ddl, f"{landing}/{fleet}/{fleet}_tripdata_2023-{m:02d}.parquet")
    damage(f"{landing}/yellow/yellow_tripdata_2023-04.parquet")
    damage(f"{landing}/fhv/fhv_tripdata_2023-05.parquet")
    got = {(r.source_file.replace("_tripdata_2023", ""), r.status, r.row_count) for r in landed_files_load(spark, landing).collect()}
    assert got == {
        ("yellow-01.parquet", "loaded", 1000), ("yellow-02.parquet", "missing", 0), ("yellow-03.parquet", "loaded", 3000),
        ("yellow-04.parquet", "unreadable", 0), ("yellow-05.parquet", "loaded", 5000), ("green-05.parquet", "missing", 0),
        ("fhv-05.parquet", "unreadable", 0), ("fhvhv-05.parquet", "loaded", 5000),
    }
    assert spark.table("raw_yellow").count() == 9000 and spark.table("raw_fhvhv").count() == 5000
    with pytest.raises(FileNotFoundError):
        landed_files_load(spark, landing, fleets=("green", "fhv"))


def test_landed_feeds_period_selection_and_stray_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    ddl = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, total_amount double"
    for m in range(1, 7):
        rows = [(1, T(2023, m, 10, 8), T(2023, m, 10, 9), 1.0, 10.0 + m)]
        if m == 5:
            rows.append((1, T(2023, 1, 20, 8), T(2023, 1, 20, 9), 1.0, 7.0))  # a January trip in the May file
        write(spark, rows, ddl, f"{landing}/yellow/yellow_tripdata_2023-{m:02d}.parquet")
    write(
        spark,
        [(T(2023, 5, 1, 1), T(2023, 5, 1, 2))],
        "pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz",
        f"{landing}/fhv/fhv_tripdata_2023-05.parquet",
    )
    feeds, skipped = load_landed_feeds(spark, landing, Period())
    assert set(feeds) == {"yellow", "fhv"}
    assert any("green" in k for k in skipped) and any("fhvhv" in k for k in skipped)
    report = {(r.fleet, r.source_file): r.rows for r in raw_file_report(feeds).collect()}
    assert len([k for k in report if k[0] == "yellow"]) == 5
    assert report[("yellow", "yellow_tripdata_2023-05.parquet")] == 2
    clean = clean_trips_from_raw(feeds)
    months = sorted(r.pickup_month for r in clean.where("fleet = 'yellow'").collect())
    assert months == [1, 1, 2, 3, 4, 5]


def test_no_readable_feed_fails(spark):
    with pytest.raises(FileNotFoundError):
        load_landed_feeds(spark, tempfile.mkdtemp(prefix="empty-"), Period())


def test_raw_layer_load_goes_on_without_a_feed_and_fails_without_any(spark):
    from tripmart.plans.layers import raw_layer_load

    data = tempfile.mkdtemp(prefix="feeds-")
    row = (1, T(2023, 5, 2, 8), T(2023, 5, 2, 9), 1.0, 1.0, 1.0, "N", 1, 2, 1, 9.0, 0.0, 0.0, 10.0, 2.5, 0.0,
           "yellow_tripdata_2023-05.parquet")
    spark.createDataFrame([row, row], FEED_SCHEMAS["yellow"]).write.parquet(f"{data}/yellow_trips.parquet")
    report = {(r.fleet, r.source_file): (r.file_month, r.rows) for r in raw_layer_load(spark, data).collect()}
    assert report == {("yellow", "yellow_tripdata_2023-05.parquet"): (5, 2)}
    with pytest.raises(FileNotFoundError):
        raw_layer_load(spark, tempfile.mkdtemp(prefix="no-feeds-"))


def test_cli_stream_job(spark):
    from tripmart.__main__ import main

    landing = tempfile.mkdtemp(prefix="landing-")
    row = (1, T(2023, 5, 2, 8), T(2023, 5, 2, 9), 1.0, 1.0, 1.0, "N", 1, 2, 1, 9.0, 0.0, 0.0, 10.0, 2.5, 0.0,
           "yellow_tripdata_2023-05.parquet")
    spark.createDataFrame([row], FEED_SCHEMAS["yellow"]).write.parquet(f"{landing}/yellow/yellow_tripdata_2023-05.parquet")
    for fleet in ("green", "fhv", "fhvhv"):
        os.makedirs(f"{landing}/{fleet}")
    out = tempfile.mkdtemp(prefix="cli-stream-")
    assert main(["stream", "raw_ingest", landing, f"{out}/t", "--checkpoint", f"{out}/c"]) == 0
    assert spark.read.parquet(f"{out}/t/raw_yellow").count() == 1
