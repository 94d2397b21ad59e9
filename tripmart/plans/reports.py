"""Report tables: the two marts dressed with labels, peak flag and period statistics, plus
cheap estimates (approximate quantiles, a stratified sample).

Windows without a partition appear only over the marts, which hold at most one row per
month or hour; they never touch trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import day_period, hour_label, money_label, month_label
from tripmart.plans.layers import fleet_facts, hourly_passengers, monthly_revenue, passengers_by_hour, revenue_by_month, trip_facts
from tripmart.plans.trips import valid_feed
from tripmart.sources.feeds import DEFAULT_PERIOD, FLEETS, Period
from tripmart.sources.storage import fresh_dir


def dress_monthly(mart: DataFrame) -> DataFrame:
    """Labels, the single peak month (earliest on ties, NaN never) and the period's mean and
    maximum of the rounded monthly averages, NaN ignored."""
    avg_ok = F.nanvl(F.col("avg_total_amount"), F.lit(None).cast("double"))
    whole = Window.partitionBy()
    order = Window.partitionBy().orderBy(F.desc_nulls_last("avg_ok"), "pickup_month")
    out = mart.withColumn("avg_ok", avg_ok)
    out = out.select(
        "pickup_month",
        month_label("pickup_month").alias("month_label"),
        "avg_total_amount",
        "total_trips",
        money_label("avg_total_amount").alias("amount_label"),
        ((F.row_number().over(order) == 1) & F.col("avg_ok").isNotNull()).alias("is_peak"),
        F.avg("avg_ok").over(whole).alias("period_mean"),
        F.max("avg_ok").over(whole).alias("period_max"),
    )
    return out.orderBy("pickup_month")


def monthly_report(spark: SparkSession, data_dir: str, fleet: str = "yellow", period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The monthly revenue mart dressed for reporting."""
    return dress_monthly(revenue_by_month(fleet_facts(spark, data_dir, fleet, period)))


def dress_hourly(mart: DataFrame) -> DataFrame:
    return mart.select(
        "pickup_hour",
        hour_label("pickup_hour").alias("hour_label"),
        day_period("pickup_hour").alias("day_period"),
        "avg_passenger_count",
        "total_trips",
        F.min("avg_passenger_count").over(Window.partitionBy()).alias("period_min"),
    ).orderBy("pickup_hour")


def hourly_report(spark: SparkSession, data_dir: str, month: int = 5, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The hourly passenger mart dressed for reporting."""
    facts = trip_facts(spark, data_dir, period.only(month), publish=False).where(F.col("pickup_month") == month)
    return dress_hourly(passengers_by_hour(facts))


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the yellow fact amount per month, from
    a mergeable quantile summary (rank error at most 1/accuracy of the rows) in one pass."""
    facts = fleet_facts(spark, data_dir, "yellow", period)
    agg = facts.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "pickup_month",
        "trips",
        F.col("q")[0].alias("approx_p50"),
        F.col("q")[1].alias("approx_p90"),
        F.col("q")[2].alias("approx_p99"),
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, columns: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its values.

    The decision depends only on the row and the seed, not on partitioning or task order, so
    a recomputed partition (after a lost executor) selects exactly the same rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """A Bernoulli sample of valid trips, drawn independently within every fleet and month."""
    parts = []
    for fleet in FLEETS:
        v = valid_feed(spark, data_dir, fleet, period)
        identity = [c for c in v.columns if c not in ("pickup_ts", "dropoff_ts", "pickup_month")]
        parts.append(
            bernoulli_sample(v, fraction, seed, identity).select("fleet", "pickup_month", "pickup_ts", "dropoff_ts")
        )
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def ordered_head(mart: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` rows of a mart in key order, for previews (a mart holds at most one row
    per month or hour, so the sort is over a handful of rows)."""
    return mart.orderBy(key).limit(n)


def publish_marts(spark: SparkSession, data_dir: str) -> None:
    """Write both marts and publish them under their names, so that readers don't compute them again."""
    for name, mart in (("monthly_revenue", monthly_revenue(spark, data_dir)), ("hourly_passengers", hourly_passengers(spark, data_dir))):
        path = fresh_dir(spark, name)
        mart.coalesce(1).write.parquet(path)
        spark.read.schema(mart.schema).parquet(path).createOrReplaceTempView(name)


def mart_head(spark: SparkSession, data_dir: str, rows: int = 24) -> DataFrame:
    """Both published marts in reading order: ``mart, position, period, average, total_trips``."""
    publish_marts(spark, data_dir)
    heads = []
    for place, (name, key, average) in enumerate((("monthly_revenue", "pickup_month", "avg_total_amount"), ("hourly_passengers", "pickup_hour", "avg_passenger_count"))):
        position = F.row_number().over(Window.partitionBy("mart").orderBy("period"))
        head = ordered_head(spark.table(name), key, rows).select(
            F.lit(place).alias("place"), F.lit(name).alias("mart"), F.col(key).cast("int").alias("period"), F.col(average).alias("average"), "total_trips"
        )
        heads.append(head.withColumn("position", position))
    both = heads[0].unionByName(heads[1]).orderBy("place", "position")
    return both.select("mart", "position", "period", "average", "total_trips")
