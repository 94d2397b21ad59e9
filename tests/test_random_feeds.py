"""Random small feeds (generated for the test, with NULLs, NaNs, repeats and stray dates)
checked against a plain-Python statement of the rules, deduplication and audit."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.functions.conform import TRIP_COLUMNS
from tripmart.operators.quality import audit_counts
from tripmart.plans.layers import clean_trips_from_raw, tagged_period_rows

BASE = dt.datetime(2023, 1, 1)

times = st.one_of(
    st.none(),
    st.integers(min_value=-60, max_value=200).map(lambda d: BASE + dt.timedelta(days=d)),
    st.sampled_from([dt.datetime(2022, 12, 31, 23, 59), dt.datetime(2023, 6, 1), dt.datetime(2024, 3, 1)]),
)
minutes = st.one_of(st.none(), st.integers(min_value=-30, max_value=90))
passengers = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 1.9, 2.0, 6.0, float("nan"), 1e12]))
amounts = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 7.5, 10.0, 12.25, float("nan")]))
row = st.tuples(st.sampled_from([1, 2]), times, minutes, passengers, amounts, st.sampled_from(["a", "b"]))


def rule(pickup, dropoff):
    if pickup is None:
        return "null_pickup"
    if pickup.year != 2023:
        return "wrong_year"
    if not 1 <= pickup.month <= 5:
        return "wrong_month"
    if dropoff is None or not dropoff > pickup:
        return "bad_duration"
    return None


def to_int(p):
    if p is None or math.isnan(p) or abs(p) >= 2**31:
        return None
    return int(p)


def key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_audit_and_clean_match_python(spark, rows):
    data = [
        (v, p, None if p is None or m is None else p + dt.timedelta(minutes=m), pc, amt, extra)
        for v, p, m, pc, amt, extra in rows
    ]
    df = spark.createDataFrame(
        data,
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, extra string",
    )
    reasons = [rule(p, d) for _, p, d, _, _, _ in data]
    clean = {
        (v, p, d, to_int(pc), key(amt))
        for (v, p, d, pc, amt, _), r in zip(data, reasons)
        if r is None
    }
    passed = sum(r is None for r in reasons)
    expected = (
        len(data),
        reasons.count("null_pickup"),
        reasons.count("wrong_year"),
        reasons.count("wrong_month"),
        reasons.count("bad_duration"),
        passed - len(clean),
        len(clean),
    )
    audit = {r.fleet: tuple(r)[1:] for r in audit_counts(tagged_period_rows({"yellow": df}), TRIP_COLUMNS).collect()}
    assert audit["yellow"] == expected
    got = {
        (r.vendor_id, r.pickup_ts, r.dropoff_ts, r.passenger_count, key(r.total_amount))
        for r in clean_trips_from_raw({"yellow": df}).collect()
    }
    assert got == clean
