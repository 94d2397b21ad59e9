"""The layered trip pipeline: raw feeds, the clean trip table, the fact table and the marts.

Every step is a lazy ``DataFrame -> DataFrame`` transformation; nothing is collected. The
registered entry points take ``(spark, data_dir)`` where ``data_dir`` holds the feed tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``, ``fhvhv_trips``).

Plan shape at scale: the period-file filter and column pruning reach the Parquet scan; the
conform, rules and tagging are one projection and one filter inside whole-stage codegen;
deduplication is the only wide shuffle (hash partitioned on the six conformed columns, with
map-side partial aggregation); the marts aggregate a handful of keys with partial
aggregation, so no hot key reaches a single reducer unreduced.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import round2
from tripmart.functions.conform import CLEAN_COLUMNS, TRIP_COLUMNS, check_contract, conform
from tripmart.operators.quality import RULES, audit_counts, deduplicate, is_valid, reject_reason
from tripmart.sources.feeds import (
    DEFAULT_PERIOD,
    FLEETS,
    SOURCE_FILE,
    Period,
    file_month,
    period_rows,
    read_feed,
)
from tripmart.sources.storage import NOTHING_THERE, fresh_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- raw layer

def load_raw_feeds(
    spark: SparkSession, data_dir: str, fleets: tuple[str, ...] = FLEETS
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open each fleet's feed with its own schema. Missing feeds are reported and left out, unless
    all are; a feed that is there but cannot be read is an error."""
    feeds: dict[str, DataFrame] = {}
    problems: dict[str, str] = {}
    for fleet in fleets:
        try:
            df = read_feed(spark, data_dir, fleet)
            df.schema  # resolves the footer now, so a missing table is noticed here
            feeds[fleet] = df
        except AnalysisException as exc:
            if exc.getCondition() not in NOTHING_THERE:
                raise
            problems[fleet] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
            log.warning("skipping feed %s: %s", fleet, problems[fleet])
    if not feeds:
        raise FileNotFoundError(f"no trip feed could be read from {data_dir}: {problems}")
    return feeds, problems


def raw_layer(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, fleets: tuple[str, ...] = FLEETS
) -> dict[str, DataFrame]:
    """One lossless raw table per readable fleet: every row of the period's files, unchanged."""
    feeds, _ = load_raw_feeds(spark, data_dir, fleets)
    return {fleet: period_rows(df, fleet, period) for fleet, df in feeds.items()}


def raw_file_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows read per fleet and file, from the raw tables."""
    parts = [
        df.groupBy(SOURCE_FILE)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(fleet).alias("fleet"),
            F.col(SOURCE_FILE).alias("source_file"),
            file_month().alias("file_month"),
            "rows",
        )
        for fleet, df in raw.items()
    ]
    return union_all(parts)


def raw_layer_load(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Load the period's files per fleet, publish ``raw_<fleet>`` views, report rows per file.

    Files of the period that a feed has no rows of are warned about by name."""
    raw = raw_layer(spark, data_dir, period)
    for fleet, df in raw.items():
        df.createOrReplaceTempView(f"raw_{fleet}")
    report = raw_file_report(raw)
    # At most one row for each file of the period.
    found = report.collect()
    missing = {name for fleet in FLEETS for name in period.files(fleet)} - {row[SOURCE_FILE] for row in found}
    for name in sorted(missing):
        log.warning("no rows of %s", name)
    return spark.createDataFrame(found, report.schema)


# ---------------------------------------------------------------- clean layer

def tag_rejects(raw: DataFrame, fleet: str, period: Period = DEFAULT_PERIOD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed rows with ``reject_reason``: the first failed rule, or NULL."""
    conformed = conform(raw, fleet, keep)
    return conformed.withColumn(
        "reject_reason", reject_reason(F.col("pickup_ts"), F.col("dropoff_ts"), period)
    )


def clean_rows(raw: DataFrame, fleet: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Conform a feed, keep rows passing the four rules, and remove duplicates."""
    conformed = conform(raw, fleet)
    valid = conformed.where(is_valid(F.col("pickup_ts"), F.col("dropoff_ts"), period))
    return deduplicate(valid)


def clean_feed(spark: SparkSession, data_dir: str, fleet: str = "yellow", period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One fleet's period-file rows conformed to the trip contract, validated and deduplicated."""
    raw = period_rows(read_feed(spark, data_dir, fleet), fleet, period)
    return clean_rows(raw, fleet, period)


def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", F.month("pickup_ts"))


def unify_clean(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Stack cleaned feeds by name, refusing any whose columns differ from the contract."""
    checked = [check_contract(df, fleet) for fleet, df in cleaned.items()]
    stacked = checked[0]
    for df in checked[1:]:
        stacked = stacked.unionByName(df)
    return with_pickup_month(stacked).select(*CLEAN_COLUMNS)


def clean_trips_from_raw(raw: dict[str, DataFrame], period: Period = DEFAULT_PERIOD) -> DataFrame:
    return unify_clean({fleet: clean_rows(df, fleet, period) for fleet, df in raw.items()})


def clean_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, publish: bool = True) -> DataFrame:
    """Distinct valid trips of all fleets with the pickup month; published as ``clean_trips``."""
    df = clean_trips_from_raw(raw_layer(spark, data_dir, period), period)
    if publish:
        df.createOrReplaceTempView("clean_trips")
    return df


def facts_from_clean(clean: DataFrame) -> DataFrame:
    """Trips with a positive amount and passenger count (NULL fails, NaN amount passes)."""
    return clean.where((F.col("total_amount") > 0) & (F.col("passenger_count") > 0)).withColumn(
        "pickup_hour", F.hour("pickup_ts")
    )


def trip_facts(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, publish: bool = True) -> DataFrame:
    """The trip-level fact table; published as ``trip_facts``."""
    df = facts_from_clean(clean_trips(spark, data_dir, period, publish=publish))
    if publish:
        df.createOrReplaceTempView("trip_facts")
    return df


def fleet_facts(spark: SparkSession, data_dir: str, fleet: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fact rows of one fleet, built from that fleet's feed alone (no other feed is scanned)."""
    raw = period_rows(read_feed(spark, data_dir, fleet), fleet, period)
    return facts_from_clean(with_pickup_month(clean_rows(raw, fleet, period)))


# ---------------------------------------------------------------- marts

def revenue_by_month(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("pickup_month")
        .agg(round2(F.avg("total_amount")).alias("avg_total_amount"), F.count(F.lit(1)).alias("total_trips"))
        .orderBy("pickup_month")
    )


def passengers_by_hour(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("pickup_hour")
        .agg(round2(F.avg("passenger_count")).alias("avg_passenger_count"), F.count(F.lit(1)).alias("total_trips"))
        .orderBy("pickup_hour")
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, fleet: str = "yellow", period: Period = DEFAULT_PERIOD, publish: bool = True
) -> DataFrame:
    """Average amount and trip count per pickup month for one fleet; published as ``monthly_revenue``."""
    df = revenue_by_month(fleet_facts(spark, data_dir, fleet, period))
    if publish:
        df.createOrReplaceTempView("monthly_revenue")
    return df


def hourly_passengers(
    spark: SparkSession, data_dir: str, month: int = 5, period: Period = DEFAULT_PERIOD, publish: bool = True
) -> DataFrame:
    """Average passengers and trip count per pickup hour of one month, all fleets;
    published as ``hourly_passengers``."""
    facts = trip_facts(spark, data_dir, period.only(month), publish=False).where(F.col("pickup_month") == month)
    df = passengers_by_hour(facts)
    if publish:
        df.createOrReplaceTempView("hourly_passengers")
    return df


# ---------------------------------------------------------------- audit and quarantine

def tagged_period_rows(
    raw: dict[str, DataFrame], period: Period = DEFAULT_PERIOD, keep: tuple[str, ...] = ()
) -> DataFrame:
    return union_all([tag_rejects(df, fleet, period, keep) for fleet, df in raw.items()])


def quality_audit(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, publish: bool = True) -> DataFrame:
    """Raw rows, rows lost to each ordered rule, duplicates and clean rows, per fleet;
    published as ``quality_audit``."""
    tagged = tagged_period_rows(raw_layer(spark, data_dir, period), period)
    df = audit_counts(tagged, TRIP_COLUMNS, FLEETS)
    if publish:
        df.createOrReplaceTempView("quality_audit")
    return df


QUARANTINE_COLUMNS = (
    "fleet",
    "reject_reason",
    "source_file",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "total_amount",
)


def quarantine_rows(raw: dict[str, DataFrame], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every period-file row a rule rejects, tagged with the first rule it failed."""
    tagged = tagged_period_rows(raw, period, keep=(SOURCE_FILE,))
    return tagged.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def rejected_trips_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the rejected rows to their own table and return that table."""
    path = out_dir or fresh_dir(spark, "quarantine")
    quarantine_rows(raw_layer(spark, data_dir, period), period).write.mode("overwrite").partitionBy(
        "fleet", "reject_reason"
    ).parquet(path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- helpers

def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------- published views

LAYER_VIEWS = ("clean_trips", "trip_facts", "monthly_revenue", "hourly_passengers", "quality_audit")


class PublishedLayers:
    """Publish every layer as a session view, keeping the clean table materialised (it feeds
    the facts and both marts) until the block ends; then release it.

    >>> with PublishedLayers(spark, data_dir) as views:
    ...     spark.table("monthly_revenue").show()
    """

    def __init__(self, spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD):
        self.spark = spark
        self.data_dir = data_dir
        self.period = period
        self.clean: DataFrame | None = None
        self.views: list[str] = []

    def __enter__(self) -> list[str]:
        raw = raw_layer(self.spark, self.data_dir, self.period)
        for fleet, df in raw.items():
            df.createOrReplaceTempView(f"raw_{fleet}")
            self.views.append(f"raw_{fleet}")
        self.clean = clean_trips_from_raw(raw, self.period).persist(StorageLevel.MEMORY_AND_DISK)
        self.clean.createOrReplaceTempView("clean_trips")
        facts = facts_from_clean(self.spark.table("clean_trips"))
        facts.createOrReplaceTempView("trip_facts")
        revenue_by_month(self.spark.table("trip_facts").where(F.col("fleet") == "yellow")).createOrReplaceTempView(
            "monthly_revenue"
        )
        passengers_by_hour(self.spark.table("trip_facts").where(F.col("pickup_month") == 5)).createOrReplaceTempView(
            "hourly_passengers"
        )
        audit_counts(tagged_period_rows(raw, self.period), TRIP_COLUMNS, FLEETS).createOrReplaceTempView("quality_audit")
        self.views.extend(LAYER_VIEWS)
        return list(self.views)

    def __exit__(self, *exc) -> None:
        if self.clean is not None:
            self.clean.unpersist()


def published_views(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Publish every layer by name, read each back by name, and report its rows."""
    with PublishedLayers(spark, data_dir, period) as views:
        counts = [(name, spark.table(name).count()) for name in views]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


# ---------------------------------------------------------------- single operators

def conformed_period_rows(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every period-file row of every fleet on the six-column trip contract, before any rule:
    time columns under canonical names, absent measures as typed NULLs, the fleet as a tag."""
    raw = raw_layer(spark, data_dir, period)
    return union_all([conform(df, fleet) for fleet, df in raw.items()])


def rows_through_rule(spark: SparkSession, data_dir: str, last_rule: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Conformed period rows that pass the ordered rules up to and including ``last_rule``."""
    later = list(RULES[RULES.index(last_rule) + 1:])
    tagged = tagged_period_rows(raw_layer(spark, data_dir, period), period)
    reason = F.col("reject_reason")
    passing = reason.isNull() | reason.isin(later) if later else reason.isNull()
    return tagged.where(passing).select(*TRIP_COLUMNS)


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period rows with a pickup time."""
    return rows_through_rule(spark, data_dir, "null_pickup")


def rule_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period rows with a pickup in the period's year."""
    return rows_through_rule(spark, data_dir, "wrong_year")


def rule_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period rows with a pickup in the period's months."""
    return rows_through_rule(spark, data_dir, "wrong_month")


def rule_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period rows passing all four rules (drop-off present and after the pickup)."""
    return rows_through_rule(spark, data_dir, "bad_duration")
