"""Read views: filtered, ordered pages over tables and rollups.

Only the filters a caller supplies become predicates (pushed into the scan),
and every order ends on a unique key so offset
paging is stable.  ``orderBy(...).limit(n)`` runs as a per-partition top-n
followed by a merge, so a page never sorts the whole table on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.operators.filters import where_optional
from leadframe.plans.rollups import daily_stats_job, geo_intelligence_job, lead_scores_job, phone_profile_job
from leadframe.plans.rollups import publisher_quality_job
from leadframe.sources.tables import Tables, table_path


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         filters: Sequence[Column] = ()) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` filtered and ordered."""
    for f in filters:
        df = df.filter(f)
    df = df.orderBy(*order)
    if offset:
        df = df.offset(offset)
    return df.limit(limit)


def page_daily_stats_job(spark: SparkSession, root: str, vertical: str = "health", date_from: str = "2024-05-01",
                         date_to: str = "2024-05-31", limit: int | None = None, offset: int = 0) -> DataFrame:
    df = daily_stats_job(spark, root)
    flt = [F.col("vertical") == vertical, F.col("stat_date").between(F.to_date(F.lit(date_from)),
                                                                      F.to_date(F.lit(date_to)))]
    order = [F.desc("stat_date"), F.asc("vertical"), F.asc("campaign"), F.asc_nulls_first("publisher_id")]
    out = page(df, order, 90 if limit is None else limit, offset, filters=flt)
    return out.select("stat_date", "vertical", "campaign", "publisher_id", "total_pings", "total_bids",
                      "total_revenue")


def page_publisher_quality_job(spark: SparkSession, root: str, min_pings: int = 10, tier: str | None = None,
                               vertical: str | None = None, limit: int | None = None, offset: int = 0) -> DataFrame:
    df = where_optional(publisher_quality_job(spark, root), {"tier": tier, "vertical": vertical}, ge={"total_pings": min_pings})
    order = [F.desc("quality_score"), F.asc("publisher_id"), F.asc("vertical")]
    out = page(df, order, 100 if limit is None else limit, offset)
    return out.select("publisher_id", "vertical", "total_pings", "quality_score", "tier")


def page_phone_profile_job(spark: SparkSession, root: str, publisher_id: str | None = "pub_1000", zip_code: str | None = None,
                           phone: str | None = None, limit: int | None = None, offset: int = 0) -> DataFrame:
    df = where_optional(phone_profile_job(spark, root), {"publisher_id": publisher_id, "zip": zip_code, "phone": phone})
    out = page(df, [F.desc("last_seen_at"), F.asc("phone")], 100 if limit is None else limit, offset)
    return out.select("phone", "zip", "publisher_id", "total_pings", "last_seen_at", "sms_state")


def page_geo_job(spark: SparkSession, root: str, min_pings: int = 5, limit: int | None = None, offset: int = 0) -> DataFrame:
    df = geo_intelligence_job(spark, root)
    out = page(df, [F.desc("total_pings"), F.asc("zip")], 200 if limit is None else limit, offset,
               filters=[F.col("total_pings") >= min_pings])
    return out.select("zip", "total_pings", "total_bids", "bid_rate")


def page_lead_scores_job(spark: SparkSession, root: str, tier: str | None = "warm", vertical: str | None = None,
                         phone: str | None = None, limit: int | None = None, offset: int = 0) -> DataFrame:
    df = where_optional(lead_scores_job(spark, root), {"tier": tier, "vertical": vertical, "phone": phone})
    out = page(df, [F.desc("score"), F.asc("phone"), F.asc("vertical")], 100 if limit is None else limit, offset)
    return out.select("phone", "vertical", "score", "tier")


def page_mid_term_job(spark: SparkSession, root: str, vertical: str = "medicare",
                      seq_state: str = "enrichment_needed", page_no: int = 2, size: int = 50) -> DataFrame:
    df = Tables(spark, root).mid_term
    page_no = max(1, int(page_no))
    out = page(df, [F.desc("created_at"), F.desc("id")], size, (page_no - 1) * size,
               filters=[F.col("vertical") == vertical, F.col("seq_state") == seq_state])
    return out.select("id", "ping_id", "phone", "campaign", "created_at")


def page_contacts_job(spark: SparkSession, root: str, phone: str = "3125550142", limit: int | None = None, offset: int = 0) -> DataFrame:
    df = Tables(spark, root).contact_history
    out = page(df, [F.desc("contacted_at"), F.desc("id")], 100 if limit is None else limit, offset,
               filters=[F.col("phone") == phone])
    return out.select("id", "contact_type", "channel", "campaign", "contacted_at")


def page_triggers_job(spark: SparkSession, root: str, flow: str | None = "sms", ping_id: int | None = None,
                      limit: int | None = None, offset: int = 0) -> DataFrame:
    df = where_optional(Tables(spark, root).sequence_triggers, {"flow": flow, "ping_id": ping_id})
    out = page(df, [F.desc("triggered_at"), F.desc("id")], 200 if limit is None else limit, offset)
    return out.select("id", "ping_id", "phone", "action", "category_matched", "triggered_at")


def page_dnc_job(spark: SparkSession, root: str, limit: int | None = None, offset: int = 0) -> DataFrame:
    df = Tables(spark, root).dnc_list
    out = page(df, [F.desc("added_at"), F.desc("id")], 100 if limit is None else limit, offset)
    return out.select("id", "phone", "source", "reason", "added_at", "expires_at")


def list_categories_job(spark: SparkSession, root: str) -> DataFrame:
    df = Tables(spark, root).category_mappings
    return df.select("campaign", "category_key", "vertical", "list_id", "enabled").orderBy("campaign",
                                                                                         "category_key")


def lead_by_id(mid_term: DataFrame, lead_id: int) -> DataFrame:
    """One stored lead row by id (empty when absent)."""
    return mid_term.filter(F.col("id") == F.lit(lead_id))


def stage_list(stages: DataFrame, macro: str | None = None) -> DataFrame:
    """Stages ordered by (macro_key, step_order), optionally for one macro."""
    if macro is not None:
        stages = stages.filter(F.col("macro_key") == macro)
    return stages.orderBy("macro_key", "step_order")


def list_mappings(mappings: DataFrame) -> DataFrame:
    """Route mappings ordered by campaign, then publisher name, then rtb_id."""
    return mappings.select("rtb_id", "publisher_id", "publisher_name", "campaign", "enabled", "synced_at").orderBy(
        F.asc_nulls_last("campaign"), F.asc_nulls_last("publisher_name"), "rtb_id")


def list_mappings_job(spark: SparkSession, root: str) -> DataFrame:
    return list_mappings(Tables(spark, root).publisher_rtb_mappings)


def list_endpoints(endpoints: DataFrame) -> DataFrame:
    """Forwarding endpoints, newest first when they carry created_at, else by name."""
    order = [F.desc("created_at"), "name"] if "created_at" in endpoints.columns else ["name"]
    return endpoints.orderBy(*order)


def page_outcomes(outcomes: DataFrame, outcome_type: str | None = None, vertical: str | None = None, since: str | None = None,
                  until: str | None = None, phone: str | None = None, limit: int = 200, offset: int = 0) -> DataFrame:
    """Outcome events, newest first; ``since`` and ``until`` are both included."""
    found = where_optional(outcomes, {"outcome_type": outcome_type, "vertical": vertical, "phone": phone},
                           ge={"occurred_at": since and F.to_timestamp(F.lit(since))},
                           le={"occurred_at": until and F.to_timestamp(F.lit(until))})
    return page(found, [F.desc("occurred_at"), F.desc("id")], limit, offset).select(
        "id", "phone", "ping_id", "campaign", "channel", "source", "occurred_at")


def page_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return page_outcomes(spark.read.parquet(table_path(root, "outcome_events")), "sms_sent", "auto", "2024-04-01 00:00:00", "2024-05-31 00:00:00", offset=10)
