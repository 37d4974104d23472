"""Join building blocks shared by the jobs.

The fact tables (pings, bid responses, triggers, contacts) are joined on ping
id, a unique key, so those joins never skew.  Configuration tables (category
and route mappings) carry no hint: Spark broadcasts a side below
``spark.sql.autoBroadcastJoinThreshold`` bytes and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_columns(responses: DataFrame) -> DataFrame:
    """Bid response columns under names that do not clash with ping columns."""
    return responses.select(
        F.col("ping_id").alias("_rp_ping_id"),
        F.col("id").alias("response_id"),
        "bid_amount",
        "won",
        "response_time_ms",
        "bid_status",
        F.col("created_at").alias("response_at"),
    )


def with_responses(pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Each ping with each of its bid responses; one row of NULLs when it has none."""
    r = response_columns(responses)
    return pings.join(r, pings["id"] == r["_rp_ping_id"], "left").drop("_rp_ping_id")


def enabled_categories(mappings: DataFrame) -> DataFrame:
    """Enabled category mapping rows."""
    return mappings.filter(F.col("enabled"))


def with_categories(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Each row with every enabled category mapping of exactly its campaign.

    Several mappings of one campaign fan the row out; that multiplicity is part
    of the rollup definitions, so it is kept.  Adds ``cat_vertical``.
    """
    cat = enabled_categories(mappings).select(
        F.col("campaign").alias("_cat_campaign"), F.col("vertical").alias("cat_vertical")
    )
    return df.join(cat, df["campaign"] == cat["_cat_campaign"], "left").drop("_cat_campaign")


def first_category(mappings: DataFrame) -> DataFrame:
    """One row per campaign: the enabled mapping with the smallest category_key.

    Columns: campaign, category_key, vertical, list_id.
    """
    best = (
        enabled_categories(mappings)
        .groupBy("campaign")
        .agg(F.min(F.struct("category_key", "vertical", "list_id")).alias("m"))
    )
    return best.select("campaign", "m.category_key", "m.vertical", "m.list_id")


def sms_contacts_by_ping(contacts: DataFrame) -> DataFrame:
    """Distinct (ping_id, contact id) of SMS contacts, for per-ping joins."""
    return (
        contacts.filter((F.col("contact_type") == "sms") & F.col("ping_id").isNotNull())
        .select(F.col("ping_id").alias("_ct_ping_id"), F.col("id").alias("contact_id"))
        .dropDuplicates(["_ct_ping_id", "contact_id"])
    )
