"""Stream jobs over a small landing folder of made-up monthly files: exactly-once outputs,
cross-file deduplication, quarantine, running audit and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tripmart.sources.feeds import FEED_SCHEMAS
from tripmart.streaming import jobs
from tripmart.streaming.final_windows import FinalWindowStream

T = dt.datetime


def yellow_row(pickup, dropoff, amount, passengers, source):
    return (1, pickup, dropoff, passengers, 1.0, 1.0, "N", 132, 48, 1, amount, 0.0, 0.0, amount, 2.5, 0.0, source)


def land(spark, landing):
    jan = "yellow_tripdata_2023-01.parquet"
    feb = "yellow_tripdata_2023-02.parquet"
    first = [
        yellow_row(T(2023, 1, 3, 8), T(2023, 1, 3, 8, 20), 12.0, 1.0, jan),
        yellow_row(T(2023, 1, 3, 8), T(2023, 1, 3, 8, 20), 12.0, 1.0, jan),  # repeat inside the file
        yellow_row(T(2023, 1, 4, 9), T(2023, 1, 4, 9), 9.0, 1.0, jan),  # zero length: rejected
        yellow_row(None, T(2023, 1, 4, 9), 9.0, 1.0, jan),  # no pickup: rejected
    ]
    second = [
        yellow_row(T(2023, 1, 3, 8), T(2023, 1, 3, 8, 20), 12.0, 1.0, feb),  # re-delivered January trip
        yellow_row(T(2023, 2, 7, 18), T(2023, 2, 7, 18, 30), 20.0, 2.0, feb),
        yellow_row(T(2023, 1, 30, 23), T(2023, 1, 31, 0, 10), 30.0, 1.0, feb),  # late January trip
    ]
    for name, rows in ((jan, first), (feb, second)):
        spark.createDataFrame(rows, FEED_SCHEMAS["yellow"]).coalesce(1).write.parquet(f"{landing}/yellow/{name}")


def test_clean_stream_exactly_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    land(spark, landing)
    stream = jobs.CleanStream(f"{out}/tables")
    stream.run(spark, landing, f"{out}/checkpoint", ("yellow",))
    stream.run(spark, landing, f"{out}/checkpoint", ("yellow",))  # restart after finishing: nothing new
    clean = stream.clean_trips(spark)
    assert clean.count() == 3
    audit = stream.audit(spark, ("yellow",)).first()
    assert tuple(audit)[1:] == (7, 1, 0, 0, 1, 2, 3)
    assert {r.reject_reason for r in stream.quarantine(spark).collect()} == {"null_pickup", "bad_duration"}
    revenue = {r.pickup_month: (r.avg_total_amount, r.total_trips) for r in stream.monthly_revenue(spark).collect()}
    assert revenue == {1: (21.0, 2), 2: (20.0, 1)}


def test_raw_ingest_takes_each_file_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="raw-out-")
    land(spark, landing)
    for _ in range(2):
        jobs.run_raw_ingest(spark, landing, f"{out}/t", f"{out}/c", ("yellow",))
    report = {r.source_file: r.rows for r in jobs.raw_ingest_report(spark, f"{out}/t", ("yellow",)).collect()}
    assert report == {"yellow_tripdata_2023-01.parquet": 4, "yellow_tripdata_2023-02.parquet": 3}


def test_zone_windows_count_each_trip_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="windows-out-")
    land(spark, landing)
    stream = jobs.ZoneWindowStream(f"{out}/tables")
    stream.run(spark, landing, f"{out}/c", ("yellow",))
    rows = stream.windows(spark).orderBy("window_start").collect()
    assert [(r.window_start, r.trips) for r in rows] == [
        (T(2023, 1, 3, 8), 1),
        (T(2023, 1, 30, 23), 1),
        (T(2023, 2, 7, 18), 1),
    ]
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=15) for r in rows)
    assert stream.windows(spark).where(F.col("pu_location_id") != 132).count() == 0


def test_zone_windows_keep_keys_and_tell_nulls_apart(spark):
    """Made-up trips that differ only in which of two columns is null are two trips."""
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="windows-out-")
    name = "yellow_tripdata_2023-01.parquet"
    row = yellow_row(T(2023, 1, 3, 8), T(2023, 1, 3, 8, 20), 12.0, 1.0, name)
    rows = [(*row[:3], None, 1.0, *row[5:]), (*row[:3], 1.0, None, *row[5:])]
    spark.createDataFrame(rows * 2, FEED_SCHEMAS["yellow"]).coalesce(1).write.parquet(f"{landing}/yellow/{name}")
    every, final = jobs.ZoneWindowStream(f"{out}/every"), FinalWindowStream(f"{out}/final")
    for stream in (every, final):
        stream.run(spark, landing, f"{stream.out}-progress", ("yellow",))
        assert [r.trips for r in stream.windows(spark).collect()] == [2]
    assert set(spark.read.parquet(every.seen_store("yellow")).columns) == {"key_a", "key_b", "batch_id", "pickup_month"}


def land_events(spark, landing):
    feb = "yellow_tripdata_2023-02.parquet"
    mar = "yellow_tripdata_2023-03.parquet"
    apr = "yellow_tripdata_2023-04.parquet"
    first = [
        yellow_row(T(2023, 2, 1, 10, 5), T(2023, 2, 1, 10, 25), 10.0, 1.0, feb),
        yellow_row(T(2023, 2, 1, 10, 40), T(2023, 2, 1, 10, 55), 11.0, 1.0, feb),
        yellow_row(T(2023, 2, 1, 12, 30), T(2023, 2, 1, 12, 45), 12.0, 1.0, feb),
    ]
    second = [
        yellow_row(T(2023, 2, 1, 12, 30), T(2023, 2, 1, 12, 45), 12.0, 1.0, mar),  # copy within the delay
        yellow_row(T(2023, 2, 1, 13, 10), T(2023, 2, 1, 13, 30), 14.0, 1.0, mar),
    ]
    third = [
        yellow_row(T(2023, 2, 1, 9, 0), T(2023, 2, 1, 9, 20), 13.0, 1.0, apr),  # far behind the watermark
        yellow_row(T(2023, 2, 1, 15, 0), T(2023, 2, 1, 15, 20), 15.0, 1.0, apr),
    ]
    for name, rows in ((feb, first), (mar, second), (apr, third)):
        spark.createDataFrame(rows, FEED_SCHEMAS["yellow"]).coalesce(1).write.parquet(f"{landing}/yellow/{name}")


def test_hourly_counts_emit_closed_hours_and_drop_late_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    land_events(spark, landing)
    jobs.run_hourly_counts_watermark(spark, landing, f"{out}/t", f"{out}/c", fleets=("yellow",))
    rows = {(r.hour_start, r.trips) for r in jobs.read_fleet_outputs(spark, f"{out}/t", ("yellow",)).collect()}
    assert (T(2023, 2, 1, 10), 2) in rows, rows
    assert all(h != T(2023, 2, 1, 9) for h, _ in rows), rows
    assert all(h < T(2023, 2, 1, 13) for h, _ in rows), rows


def test_dedup_within_watermark_drops_near_copies(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="dedup-")
    land_events(spark, landing)
    jobs.run_dedup_within_watermark(spark, landing, f"{out}/t", f"{out}/c", fleets=("yellow",))
    got = [r.pickup_ts for r in jobs.read_fleet_outputs(spark, f"{out}/t", ("yellow",)).collect()]
    assert got.count(T(2023, 2, 1, 12, 30)) == 1
    assert T(2023, 2, 1, 13, 10) in got and T(2023, 2, 1, 10, 5) in got


def test_dedup_keeps_later_files_after_a_trip_dated_years_ahead(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="dedup-")
    jan, feb, mar = (f"yellow_tripdata_2023-0{m}.parquet" for m in (1, 2, 3))
    far = yellow_row(T(2098, 1, 1, 10, 0), T(2098, 1, 1, 10, 20), 9.0, 1.0, jan)
    again = (T(2023, 1, 5, 8, 0), T(2023, 1, 5, 8, 20), 11.0, 1.0)
    late = yellow_row(T(2023, 3, 1, 9, 0), T(2023, 3, 1, 9, 20), 12.0, 1.0, mar)
    for name, rows in ((jan, [far, yellow_row(*again, jan)]), (feb, [yellow_row(*again, feb)]), (mar, [late])):
        spark.createDataFrame(rows, FEED_SCHEMAS["yellow"]).coalesce(1).write.parquet(f"{landing}/yellow/{name}")
    jobs.run_dedup_within_watermark(spark, landing, f"{out}/t", f"{out}/c", fleets=("yellow",))
    got = sorted(r.pickup_ts for r in jobs.read_fleet_outputs(spark, f"{out}/t", ("yellow",)).collect())
    assert got == [T(2023, 1, 5, 8, 0), T(2023, 3, 1, 9, 0), T(2098, 1, 1, 10, 0)]


def test_event_time_does_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = T(2023, 3, 12, 2, 30)  # this time does not exist in New York
    try:
        for other in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            row = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00' AS t")
            back = row.select(jobs.wall_clock(jobs.event_time(row.t)).alias("t"), (jobs.event_time(row.t).cast("long") % 3600).alias("s")).first()
            assert (back.t, back.s) == (wall, 1800)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_final_windows_over_restarts(spark):
    """Made-up files landed one by one: a late copy, a late new trip and a window that becomes final."""
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="final-")
    stream = FinalWindowStream(f"{out}/t")
    assert stream.windows(spark).collect() == []
    january = [(T(2023, 1, 2, 8, 5), T(2023, 1, 2, 8, 20), 5.0, 1.0), (T(2023, 1, 2, 8, 14), T(2023, 1, 2, 9, 0), 6.0, 1.0)]
    months = {
        1: [*january, january[0], (T(2098, 1, 1, 1), T(2098, 1, 1, 2), 1.0, 1.0)],
        2: [january[1], (T(2023, 2, 20, 8), T(2023, 2, 20, 9), 7.0, 1.0), (T(2023, 1, 2, 8, 1), T(2023, 1, 2, 9), 8.0, 1.0)],
        3: [(T(2023, 1, 2, 8, 2), T(2023, 1, 2, 9), 9.0, 1.0), (T(2023, 2, 20, 8, 3), T(2023, 2, 20, 9), 7.0, 1.0)],
    }
    seen = []
    for month, rows in months.items():
        name = f"yellow_tripdata_2023-0{month}.parquet"
        data = spark.createDataFrame([yellow_row(*r, name) for r in rows], FEED_SCHEMAS["yellow"])
        data.coalesce(1).write.parquet(f"{landing}/yellow/{name}")
        for _ in range(2):
            stream.run(spark, landing, f"{out}/c", ("yellow",))
        seen.append({r.window_start: (r.trips, r.is_final) for r in stream.windows(spark).collect()})
    first, second = T(2023, 1, 2, 8), T(2023, 2, 20, 8)
    assert seen == [{first: (2, False)}, {first: (3, True), second: (1, False)}, {first: (3, True), second: (2, False)}]
    # A batch that runs again changes nothing.
    again = spark.createDataFrame([], "fleet STRING, key_a BIGINT, key_b BIGINT, pu_location_id BIGINT, pickup_ts TIMESTAMP_NTZ")
    stream.process(again, 3)
    stream.process(again, 3)
    assert {r.window_start: (r.trips, r.is_final) for r in stream.windows(spark).collect()} == seen[-1]


def test_stores_that_nothing_was_written_to_are_empty(spark):
    stream = jobs.CleanStream(tempfile.mkdtemp(prefix="unused-"))
    assert stream.quarantine(spark).collect() == [] and stream.monthly_revenue(spark).collect() == []
    assert {r.raw_rows for r in stream.audit(spark).collect()} == {0}
    assert jobs.ZoneWindowStream(tempfile.mkdtemp(prefix="unused-")).windows(spark).collect() == []
