"""Dashboard reports over a recent period: summary, hourly volume, per campaign, speed buckets, log.

Each report filters pings by the period first, so the filter is pushed into the
parquet scan, then joins the surviving pings to their responses on ping id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import (
    as_of_ts,
    count_if,
    mean_amount,
    ratio,
    ratio_or_zero,
    round_half_up,
)
from leadframe.operators.filters import between_times, where_optional
from leadframe.operators.joins import with_responses
from leadframe.sources.tables import Tables


def recent_pings(pings: DataFrame, as_of: str | None = None, hours: int | None = 24 * 7,
                 campaign: str | None = None, publisher_id: str | None = None) -> DataFrame:
    """Pings created at or after ``as_of`` minus ``hours`` (None: all), of one campaign or publisher if given."""
    pings = where_optional(pings, eq={"campaign": campaign, "publisher_id": publisher_id})
    if hours is None:
        return pings
    return pings.filter(F.col("created_at") >= as_of_ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours)))


def stats_summary(pings: DataFrame, responses: DataFrame, as_of: str | None = None, days: int | None = 7,
                  campaign: str | None = None, publisher_id: str | None = None) -> DataFrame:
    """One-row summary of the period: volume, duplicates, bids, wins, response times, rates."""
    p = recent_pings(pings, as_of, days and 24 * days, campaign, publisher_id)
    j = with_responses(p, responses)
    a = j.agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("is_duplicate")).alias("duplicates"),
        count_if(F.col("response_id").isNotNull()).alias("with_response"),
        count_if(F.col("bid_amount").isNotNull()).alias("total_bids"),
        count_if(F.col("won")).alias("total_won"),
        F.avg("response_time_ms").alias("_avg_ms"),
        F.min("response_time_ms").alias("min_response_ms"),
        F.max("response_time_ms").alias("max_response_ms"),
        mean_amount("bid_amount").alias("_avg_bid"),
        F.max("bid_amount").alias("max_bid"),
    )
    return a.select(
        "total_pings",
        "duplicates",
        "with_response",
        "total_bids",
        "total_won",
        round_half_up("_avg_ms", 1).alias("avg_response_ms"),
        "min_response_ms",
        "max_response_ms",
        round_half_up("_avg_bid", 4).alias("avg_bid"),
        "max_bid",
        ratio_or_zero("total_bids", "total_pings").alias("bid_rate"),
        ratio_or_zero("total_won", "total_bids").alias("win_rate"),
        ratio_or_zero("duplicates", "total_pings").alias("duplicate_rate"),
    )


def stats_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats_summary(t.pings, t.bid_responses)


# The periods of the dashboard, shortest first: each one holds the pings of those before it.
PERIOD_DAYS = {"today": 1, "7d": 7, "30d": 30, "all": None}
CUBE_COUNTS = ["total_pings", "duplicates", "total_bids", "total_won"]


def dashboard_cube(pings: DataFrame, responses: DataFrame, as_of: str | None = None) -> DataFrame:
    """The summary for every period and every choice of campaign and publisher at once.

    ``filter_by`` names what a row is filtered by ('none', 'campaign', 'publisher', 'both'); NULL
    campaigns and publishers can't be chosen.  Each ping is counted once, under the shortest period
    that holds it.  The counts per campaign and publisher are then summed up for the longer periods
    and the wider choices, so no period or choice reads the pings again.
    """
    shortest = F.lit(len(PERIOD_DAYS) - 1)
    for i, days in reversed(list(enumerate(PERIOD_DAYS.values()))):
        if days is not None:
            shortest = F.when(F.col("created_at") >= as_of_ts(as_of) - F.make_dt_interval(F.lit(days)), i).otherwise(shortest)
    keyed = pings.select("id", "campaign", "publisher_id", "is_duplicate", shortest.alias("_shortest"))
    parts = with_responses(keyed, responses).groupBy("_shortest", "campaign", "publisher_id").agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("is_duplicate")).alias("duplicates"),
        F.count("bid_amount").alias("total_bids"),
        count_if(F.col("won")).alias("total_won"),
        F.sum("response_time_ms").alias("_ms"),
        F.count("response_time_ms").alias("_timed"),
        F.sum("bid_amount").alias("_amount"),
        F.max("bid_amount").alias("max_bid"),
    )
    # A row of zeros in the shortest period gives every period its unfiltered row.
    zeros = pings.sparkSession.range(1).select(F.lit(0).alias("_shortest"), *(F.lit(0).cast("long").alias(c) for c in [*CUBE_COUNTS, "_timed"]))
    periods = F.array(*map(F.lit, PERIOD_DAYS))
    parts = parts.unionByName(zeros, allowMissingColumns=True).withColumn(
        "period", F.explode(F.slice(periods, F.col("_shortest") + 1, len(PERIOD_DAYS))))

    choices = [["period", *chosen] for chosen in ([], ["campaign"], ["publisher_id"], ["campaign", "publisher_id"])]
    cube = parts.groupingSets([[F.col(c) for c in choice] for choice in choices], "period", "campaign", "publisher_id").agg(
        *(F.sum(c).alias(c) for c in [*CUBE_COUNTS, "_ms", "_timed", "_amount"]), F.max("max_bid").alias("max_bid"),
        F.grouping("campaign").alias("_any_campaign"), F.grouping("publisher_id").alias("_any_publisher"))
    by_campaign, by_publisher = F.col("_any_campaign") == 0, F.col("_any_publisher") == 0
    cube = cube.filter((~by_campaign | F.col("campaign").isNotNull()) & (~by_publisher | F.col("publisher_id").isNotNull()))
    return cube.select(
        "period",
        F.when(by_campaign & by_publisher, "both").when(by_campaign, "campaign").when(by_publisher, "publisher")
        .otherwise("none").alias("filter_by"),
        "campaign", "publisher_id", *CUBE_COUNTS,
        ratio("_ms", "_timed", None).alias("avg_response_ms"),
        ratio("_amount", "total_bids", None).alias("avg_bid"),
        F.col("max_bid").cast("decimal(10,4)").alias("max_bid"),
        ratio_or_zero("total_bids", "total_pings").alias("bid_rate"),
        ratio_or_zero("total_won", "total_bids").alias("win_rate"),
    )


def dashboard_cube_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard_cube(t.pings, t.bid_responses)


def hourly_volume(pings: DataFrame, responses: DataFrame, as_of: str | None = None, hours: int | None = 24,
                  campaign: str | None = None, publisher_id: str | None = None) -> DataFrame:
    """Pings, bids and mean response time per UTC (day, hour) of the last ``hours``."""
    p = recent_pings(pings, as_of, hours, campaign, publisher_id)
    j = with_responses(p, responses)
    return j.groupBy(F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        count_if(F.col("bid_amount").isNotNull()).alias("bids"),
        F.avg("response_time_ms").alias("avg_ms"),
    )


def hourly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hourly_volume(t.pings, t.bid_responses)


def by_campaign(pings: DataFrame, responses: DataFrame, as_of: str | None = None, days: int | None = 7,
                  campaign: str | None = None, publisher_id: str | None = None) -> DataFrame:
    """Per campaign (exact text, NULL a group) volume, bids, wins, timings and percent rates."""
    p = recent_pings(pings, as_of, days and 24 * days, campaign, publisher_id)
    j = with_responses(p, responses)
    a = j.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("bid_amount").isNotNull()).alias("bids"),
        count_if(F.col("won")).alias("won"),
        F.avg("response_time_ms").alias("avg_response_ms"),
        mean_amount("bid_amount").alias("avg_bid_amount"),
        F.max("created_at").alias("last_ping_at"),
    )
    return a.select(
        "*",
        ratio_or_zero("bids", "total_pings").alias("bid_rate"),
        ratio_or_zero("won", "bids").alias("win_rate"),
    )


def by_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return by_campaign(t.pings, t.bid_responses)


def speed_buckets(pings: DataFrame, responses: DataFrame, as_of: str | None = None, days: int | None = 7,
                  campaign: str | None = None, publisher_id: str | None = None) -> DataFrame:
    """Response counts below 10 ms, 10-24, 25-44 and 45 ms or more for recent pings."""
    p = recent_pings(pings, as_of, days and 24 * days, campaign, publisher_id).select(F.col("id").alias("_pid"))
    r = responses.filter(F.col("response_time_ms").isNotNull()).select("ping_id", "response_time_ms")
    j = r.join(p, r["ping_id"] == p["_pid"], "left_semi")
    ms = F.col("response_time_ms")
    return j.agg(
        count_if(ms < 10).alias("under_10ms"),
        count_if(ms.between(10, 24)).alias("ms_10_24"),
        count_if(ms.between(25, 44)).alias("ms_25_44"),
        count_if(ms >= 45).alias("ms_45_plus"),
    )


def speed_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return speed_buckets(t.pings, t.bid_responses)


def filter_won(df: DataFrame, won: bool | None) -> DataFrame:
    """Tri-state won filter: True keeps won rows; False keeps not-won and unknown; None keeps all."""
    if won is None:
        return df
    return df.filter(F.col("won")) if won else df.filter(~F.coalesce(F.col("won"), F.lit(False)))


def ping_log(
    pings: DataFrame,
    responses: DataFrame,
    publisher_id: str | None = None,
    campaign: str | None = None,
    won: bool | None = None,
    since: str | None = None,
    until: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Newest pings with their bid outcome, masked phone and default status.

    Only supplied filters become predicates.  The order ends on unique ids, so
    the top-n result is deterministic.
    """
    p = pings.select("id", "phone", "publisher_id", "campaign", "created_at")
    p = where_optional(p, eq={"publisher_id": publisher_id, "campaign": campaign})
    p = between_times(p, "created_at", since=since, until=until)
    j = filter_won(with_responses(p, responses), won)
    top = j.orderBy(F.desc("created_at"), F.desc("id"), F.desc_nulls_last("response_id")).limit(limit)
    return top.select(
        "id",
        "response_id",
        "created_at",
        F.expr("right(phone, 4)").alias("phone_last4"),
        "campaign",
        F.coalesce("bid_status", F.lit("pending")).alias("status"),
        "bid_amount",
        F.col("response_id").isNotNull().alias("has_response"),
        F.col("bid_amount").isNotNull().alias("has_bid"),
    )


def ping_log_job(spark: SparkSession, root: str, publisher_id: str = "pub_1111", won: bool | None = False,
                 limit: int = 500) -> DataFrame:
    t = Tables(spark, root)
    return ping_log(t.pings, t.bid_responses, publisher_id=publisher_id, won=won, limit=limit)
