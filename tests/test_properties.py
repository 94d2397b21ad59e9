"""Laws of the pipeline: idempotent cleaning, independence from row order and partitioning,
and marts that add up to the fact table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.functions.conform import TRIP_COLUMNS
from tripmart.operators.quality import audit_counts
from tripmart.plans.layers import (
    clean_rows,
    clean_trips_from_raw,
    facts_from_clean,
    passengers_by_hour,
    raw_layer,
    revenue_by_month,
    tagged_period_rows,
)

from support import assert_same_rows, rows_of_spark, sf_dir


def test_cleaning_is_idempotent(spark):
    raw = raw_layer(spark, sf_dir("odd"))
    once = clean_rows(raw["yellow"], "yellow")
    twice = clean_rows(once.drop("fleet").withColumnsRenamed(
        {"vendor_id": "VendorID", "pickup_ts": "tpep_pickup_datetime", "dropoff_ts": "tpep_dropoff_datetime"}
    ), "yellow")
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice))


def test_row_order_and_partitioning_do_not_matter(spark):
    raw = raw_layer(spark, sf_dir("odd"))
    shuffled = {f: df.repartition(7).orderBy(F.rand(3)) for f, df in raw.items()}
    a = audit_counts(tagged_period_rows(raw), TRIP_COLUMNS)
    b = audit_counts(tagged_period_rows(shuffled), TRIP_COLUMNS)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    assert_same_rows(rows_of_spark(clean_trips_from_raw(raw)), rows_of_spark(clean_trips_from_raw(shuffled)))


def test_marts_add_up_to_facts(spark):
    facts = facts_from_clean(clean_trips_from_raw(raw_layer(spark, sf_dir("sf0.01"))))
    monthly = revenue_by_month(facts.where("fleet = 'yellow'")).agg(F.sum("total_trips")).first()[0]
    assert monthly == facts.where("fleet = 'yellow'").count()
    hourly = passengers_by_hour(facts.where("pickup_month = 5")).agg(F.sum("total_trips")).first()[0]
    assert hourly == facts.where("pickup_month = 5").count()
    assert facts.where("fleet IN ('fhv', 'fhvhv')").count() == 0
