"""Partial results per day, from which the lifetime rollups are put together.

A part sums up the pings of one UTC day, phone, zip, publisher and campaign, with
their bid responses.  Everything in it can be merged: counts and sums add up, and
the latest ping is the greatest (time, id).  A nightly run therefore joins pings
and responses of new days only, replaces the parts of those days, and reads older
days as parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadframe.functions.columns import count_if, ratio
from leadframe.operators.joins import with_categories
from leadframe.plans import rollups

PART_KEYS = ["phone", "zip", "publisher_id", "campaign"]


def daily_parts(joined: DataFrame) -> DataFrame:
    """Parts of pings x responses (:func:`leadframe.plans.rollups.joined_base`), with their ``day`` as text."""
    has_bid = F.col("bid_amount").isNotNull()
    return joined.groupBy(F.to_date("created_at").cast("string").alias("day"), *PART_KEYS).agg(
        F.count(F.lit(1)).alias("pings"),
        count_if(has_bid).alias("bids"),
        count_if(F.col("won")).alias("wins"),
        count_if(F.col("is_duplicate")).alias("duplicates"),
        F.sum("bid_amount").alias("amount"),
        F.max("bid_amount").alias("max_bid"),
        F.max(F.when(has_bid, F.col("response_at"))).alias("last_bid_at"),
        F.sum("response_time_ms").alias("response_ms"),
        F.count("response_time_ms").alias("timed"),
        F.min("created_at").alias("first_at"),
        F.max(F.struct("created_at", "id")).alias("latest"),
    )


def _mean_bid() -> Column:
    return F.sum("amount").cast("double") / F.when(F.sum("bids") > 0, F.sum("bids"))


def _vertical() -> Column:
    return F.coalesce("cat_vertical", F.lit("unknown")).alias("vertical")


def publisher_quality(parts: DataFrame, mappings: DataFrame) -> DataFrame:
    """As :func:`leadframe.plans.rollups.publisher_quality`."""
    known = with_categories(parts.filter(F.col("publisher_id").isNotNull()), mappings)
    return rollups.with_publisher_rates(known.groupBy("publisher_id", _vertical()).agg(
        F.sum("pings").alias("total_pings"),
        F.sum("bids").alias("total_bids"),
        F.sum("wins").alias("total_wins"),
        F.sum("duplicates").alias("total_duplicates"),
        _mean_bid().alias("avg_bid_amount"),
        F.sum("amount").cast("double").alias("total_revenue"),
        (F.sum("response_ms") / F.when(F.sum("timed") > 0, F.sum("timed"))).alias("avg_response_ms"),
        F.min("first_at").alias("first_ping_at"),
        F.max("latest.created_at").alias("last_ping_at"),
    ))


def phone_profile(parts: DataFrame, contacts: DataFrame, triggers: DataFrame, as_of: str | None = None) -> DataFrame:
    """As :func:`leadframe.plans.rollups.phone_profile`."""
    return rollups.with_phone_history(parts.groupBy("phone").agg(
        F.max(F.when(F.col("zip").isNotNull(), F.struct("latest", "zip")))["zip"].alias("zip"),
        F.max(F.struct("latest", "publisher_id", "campaign")).alias("_last"),
        F.sum("pings").alias("total_pings"),
        F.sum("bids").alias("total_bids"),
        F.sum("wins").alias("total_wins"),
        F.sum("amount").cast("double").alias("total_revenue"),
        _mean_bid().alias("avg_bid_amount"),
        F.max("max_bid").alias("max_bid_amount"),
        F.max("last_bid_at").alias("last_bid_at"),
        F.min("first_at").alias("first_seen_at"),
        F.max("latest.created_at").alias("last_seen_at"),
    ), contacts, triggers, as_of)


def geo_intelligence(parts: DataFrame) -> DataFrame:
    """As :func:`leadframe.plans.rollups.geo_intelligence`."""
    known = parts.filter(F.col("zip").isNotNull() & (F.length(F.trim("zip")) > 0))
    return known.groupBy("zip").agg(
        F.sum("pings").alias("total_pings"),
        F.sum("bids").alias("total_bids"),
        F.sum("wins").alias("total_wins"),
        _mean_bid().alias("avg_bid_amount"),
    ).withColumn("bid_rate", ratio("total_bids", "total_pings", 4))


def lead_scores(parts: DataFrame, mappings: DataFrame, as_of: str | None = None) -> DataFrame:
    """As :func:`leadframe.plans.rollups.lead_scores`."""
    return rollups.scored_leads(with_categories(parts, mappings).groupBy("phone", _vertical()).agg(
        F.sum("pings").alias("total_pings"),
        F.sum("wins").alias("total_wins"),
        F.max("latest.created_at").alias("last_ping_at"),
        _mean_bid().alias("avg_bid"),
    ), as_of)
