"""Nightly rollups: daily stats, publisher quality, phone profiles, geo, lead scores.

Each rollup is one logical plan: scan, join pings to their bid responses on
ping id, attach the (broadcast, size-checked) category mapping, and aggregate
with partial aggregation before the shuffle.  Nothing is collected; the
result is a DataFrame that the caller upserts into the rollup table.

The category join fans a ping out to every enabled mapping of its campaign;
the rollup definitions count those joined rows, so the fan-out is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import (
    as_of_ts,
    count_if,
    mean_amount,
    ratio,
    round_half_up,
    seconds_between,
)
from leadframe.operators.joins import sms_contacts_by_ping, with_categories, with_responses
from leadframe.operators.latest import latest_value
from leadframe.operators.quantiles import exact_percentile
from leadframe.settings import LEAD_SCORE_MODEL, SUPPRESSION_DAYS
from leadframe.sources.tables import Tables

PING_COLS = ["id", "phone", "zip", "publisher_id", "campaign", "is_duplicate", "created_at"]


def _pings(pings: DataFrame) -> DataFrame:
    return pings.select(*PING_COLS)


def joined_base(pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Pings (rollup columns) with each of their responses: the input every rollup starts from."""
    return with_responses(_pings(pings), responses)


# ---------------------------------------------------------------- daily stats
def daily_stats(pings: DataFrame, responses: DataFrame, mappings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per (UTC day, vertical, campaign, publisher) counts, bids, wins, SMS sends and revenue."""
    j = joined_base(pings, responses)
    ct = sms_contacts_by_ping(contacts)
    j = j.join(ct, j["id"] == ct["_ct_ping_id"], "left").drop("_ct_ping_id")
    j = with_categories(j, mappings)
    has_bid = F.col("bid_amount").isNotNull()
    return (
        j.groupBy(
            F.to_date("created_at").alias("stat_date"),
            F.coalesce("cat_vertical", F.lit("unknown")).alias("vertical"),
            F.coalesce("campaign", F.lit("unknown")).alias("campaign"),
            "publisher_id",
        )
        .agg(
            F.count(F.lit(1)).alias("total_pings"),
            count_if(has_bid).alias("total_bids"),
            count_if(F.col("won")).alias("total_wins"),
            count_if(F.col("response_id").isNotNull() & ~has_bid).alias("total_no_bids"),
            count_if(F.col("contact_id").isNotNull()).alias("total_sms_sent"),
            mean_amount("bid_amount").alias("avg_bid_amount"),
            F.max("bid_amount").alias("max_bid_amount"),
            F.sum("bid_amount").cast("double").alias("total_revenue"),
            F.avg("response_time_ms").alias("avg_response_ms"),
        )
    )


def daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_stats(t.pings, t.bid_responses, t.category_mappings, t.contact_history)


# ---------------------------------------------------------- publisher quality
def quality_score(b, w, d):
    """min(100, 40*bid_rate + 40*win_rate + 20*(1 - dup_rate)), unrounded."""
    return F.least(F.lit(100.0), F.lit(40.0) * b + F.lit(40.0) * w + F.lit(20.0) * (F.lit(1.0) - d))


def quality_tier(score):
    return (
        F.when(score >= 80, "platinum").when(score >= 60, "gold").when(score >= 40, "silver").otherwise("bronze")
    )


def publisher_quality(pings: DataFrame, responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per (publisher, vertical) bid, win and duplicate rates with a score and tier."""
    j = joined_base(pings, responses).filter(F.col("publisher_id").isNotNull())
    j = with_categories(j, mappings)
    agg = j.groupBy("publisher_id", F.coalesce("cat_vertical", F.lit("unknown")).alias("vertical")).agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("bid_amount").isNotNull()).alias("total_bids"),
        count_if(F.col("won")).alias("total_wins"),
        count_if(F.col("is_duplicate")).alias("total_duplicates"),
        mean_amount("bid_amount").alias("avg_bid_amount"),
        F.sum("bid_amount").cast("double").alias("total_revenue"),
        F.avg("response_time_ms").alias("avg_response_ms"),
        F.min("created_at").alias("first_ping_at"),
        F.max("created_at").alias("last_ping_at"),
    )
    return with_publisher_rates(agg)


def with_publisher_rates(agg: DataFrame) -> DataFrame:
    """Totals per (publisher, vertical) with their rates, score and tier."""
    n = F.col("total_pings").cast("double")
    b, w, d = F.col("total_bids") / n, F.col("total_wins") / n, F.col("total_duplicates") / n
    score = quality_score(b, w, d)
    return agg.select(
        "*",
        round_half_up(b, 4).alias("bid_rate"),
        round_half_up(w, 4).alias("win_rate"),
        round_half_up(d, 4).alias("dup_rate"),
        round_half_up(score, 2).alias("quality_score"),
        quality_tier(score).alias("tier"),
    )


def publisher_quality_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publisher_quality(t.pings, t.bid_responses, t.category_mappings)


# -------------------------------------------------------------- phone profile
def sms_state(last_contacted, as_of: str | None = None, days: int = SUPPRESSION_DAYS):
    """'never' without contacts, 'active' within ``days`` of the clock, else 'dormant'."""
    age = seconds_between(as_of_ts(as_of), last_contacted)
    return (
        F.when(last_contacted.isNull(), "never")
        .when(age <= F.lit(days * 86400.0), "active")
        .otherwise("dormant")
    )


def contacts_by_phone(contacts: DataFrame) -> DataFrame:
    """Contact count and last contact time per phone (all contact types)."""
    return contacts.groupBy("phone").agg(
        F.count(F.lit(1)).alias("total_contacts"), F.max("contacted_at").alias("last_contacted_at")
    )


def contacts_by_phone_job(spark: SparkSession, root: str) -> DataFrame:
    return contacts_by_phone(Tables(spark, root).contact_history)


def phone_profile(
    pings: DataFrame,
    responses: DataFrame,
    contacts: DataFrame,
    triggers: DataFrame,
    as_of: str | None = None,
) -> DataFrame:
    """One row per phone: activity, bids, latest zip/publisher/campaign, contacts, SMS state, last action."""
    j = joined_base(pings, responses)
    order = ["created_at", "id"]
    has_bid = F.col("bid_amount").isNotNull()
    prof = j.groupBy("phone").agg(
        latest_value("zip", order).alias("zip"),
        F.max(F.struct(*order, "publisher_id", "campaign")).alias("_last"),
        F.count(F.lit(1)).alias("total_pings"),
        count_if(has_bid).alias("total_bids"),
        count_if(F.col("won")).alias("total_wins"),
        F.sum("bid_amount").cast("double").alias("total_revenue"),
        mean_amount("bid_amount").alias("avg_bid_amount"),
        F.max("bid_amount").alias("max_bid_amount"),
        F.max(F.when(has_bid, F.col("response_at"))).alias("last_bid_at"),
        F.min("created_at").alias("first_seen_at"),
        F.max("created_at").alias("last_seen_at"),
    )
    return with_phone_history(prof, contacts, triggers, as_of)


def with_phone_history(prof: DataFrame, contacts: DataFrame, triggers: DataFrame, as_of: str | None = None) -> DataFrame:
    """Totals per phone with its contacts, SMS state and last action; ``_last`` has the latest publisher and campaign."""
    c = contacts_by_phone(contacts).withColumnRenamed("phone", "_c_phone")
    a = triggers.groupBy(F.col("phone").alias("_a_phone")).agg(F.max("action").alias("last_action"))
    out = prof.join(c, prof["phone"] == c["_c_phone"], "left").join(a, prof["phone"] == a["_a_phone"], "left")
    return out.select(
        "phone",
        "zip",
        F.col("_last.publisher_id").alias("publisher_id"),
        F.col("_last.campaign").alias("campaign"),
        "total_pings",
        "total_bids",
        "total_wins",
        "total_revenue",
        "avg_bid_amount",
        "max_bid_amount",
        "last_bid_at",
        "first_seen_at",
        "last_seen_at",
        F.coalesce("total_contacts", F.lit(0)).cast("long").alias("contact_count"),
        "last_contacted_at",
        sms_state(F.col("last_contacted_at"), as_of).alias("sms_state"),
        "last_action",
    )


def phone_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return phone_profile(t.pings, t.bid_responses, t.contact_history, t.sequence_triggers)


# ----------------------------------------------------------- geo intelligence
def geo_intelligence(pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Per zip ping, bid and win counts with average bid and bid rate."""
    j = joined_base(pings, responses).filter(F.col("zip").isNotNull() & (F.length(F.trim("zip")) > 0))
    agg = j.groupBy("zip").agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("bid_amount").isNotNull()).alias("total_bids"),
        count_if(F.col("won")).alias("total_wins"),
        mean_amount("bid_amount").alias("avg_bid_amount"),
    )
    return agg.withColumn("bid_rate", ratio("total_bids", "total_pings", 4))


def geo_intelligence_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_intelligence(t.pings, t.bid_responses)


# ---------------------------------------------------------------- lead scores
def lead_score_inputs(pings: DataFrame, responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per (phone, vertical): joined rows, wins, last ping and average bid."""
    j = with_categories(joined_base(pings, responses), mappings)
    return j.groupBy("phone", F.coalesce("cat_vertical", F.lit("unknown")).alias("vertical")).agg(
        F.count(F.lit(1)).alias("total_pings"),
        count_if(F.col("won")).alias("total_wins"),
        F.max("created_at").alias("last_ping_at"),
        mean_amount("bid_amount").alias("avg_bid"),
    )


def score_tier(score):
    return F.when(score >= 70, "hot").when(score >= 40, "warm").when(score >= 20, "cold").otherwise("dormant")


def lead_scores(pings: DataFrame, responses: DataFrame, mappings: DataFrame, as_of: str | None = None) -> DataFrame:
    """Lead score (win rate plus recency bonus) and tier per phone and vertical."""
    return scored_leads(lead_score_inputs(pings, responses, mappings), as_of)


def scored_leads(base: DataFrame, as_of: str | None = None) -> DataFrame:
    """Scores and tiers of the totals per phone and vertical."""
    days = seconds_between(as_of_ts(as_of), F.col("last_ping_at")) / F.lit(86400.0)
    bonus = F.when(days <= 7, 20).when(days <= 30, 10).otherwise(0)
    win_rate = F.col("total_wins").cast("double") / F.col("total_pings")
    score = F.least(F.lit(100.0), F.lit(60.0) * win_rate + bonus)
    return base.select(
        "phone",
        "vertical",
        "total_pings",
        "total_wins",
        "last_ping_at",
        "avg_bid",
        bonus.cast("int").alias("recency_bonus"),
        round_half_up(win_rate, 4).alias("factor_win_rate"),
        round_half_up(days, 1).alias("factor_days"),
        round_half_up(score, 2).alias("score"),
        score_tier(score).alias("tier"),
        F.lit(LEAD_SCORE_MODEL).alias("model_version"),
    )


def lead_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lead_scores(t.pings, t.bid_responses, t.category_mappings)


def lead_value(pings: DataFrame, responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Smoothed conversion probability (wins+1)/(pings+2) and expected value per phone and vertical."""
    base = lead_score_inputs(pings, responses, mappings)
    prob = (F.col("total_wins") + F.lit(1)).cast("double") / (F.col("total_pings") + F.lit(2))
    return base.select(
        "phone",
        "vertical",
        round_half_up(prob, 4).alias("conversion_prob"),
        round_half_up(prob * F.col("avg_bid"), 2).alias("estimated_value"),
    )


def lead_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lead_value(t.pings, t.bid_responses, t.category_mappings)


# -------------------------------------------------------------- daily quality
def daily_quality(pings: DataFrame, responses: DataFrame, triggers: DataFrame) -> DataFrame:
    """Per UTC day: exact p95 response time, errors, enrichment/suppression/category-match rates."""
    days = pings.select("id", F.to_date("created_at").alias("stat_date"))
    j = with_responses(days, responses)
    base = j.groupBy("stat_date").agg(count_if(F.col("bid_status") == "error").alias("total_errors"))
    p95 = exact_percentile(j, ["stat_date"], "response_time_ms", 0.95, "p95_response_ms")
    tr = triggers.filter(F.col("ping_id").isNotNull()).select("ping_id", "flow", "action")
    tj = tr.join(days, tr["ping_id"] == days["id"], "inner")
    rtb, sms = F.col("flow") == "rtb", F.col("flow") == "sms"
    rates = tj.groupBy("stat_date").agg(
        count_if(rtb).alias("_rtb"),
        count_if(rtb & (F.col("action") == "top_of_funnel")).alias("_tof"),
        count_if(sms).alias("_sms"),
        count_if(sms & (F.col("action") == "sms_suppressed")).alias("_sup"),
        count_if(sms & (F.col("action") == "campaignkit_trigger")).alias("_hit"),
    )
    out = base.join(p95, "stat_date", "left").join(rates, "stat_date", "left")
    return out.select(
        "stat_date",
        "p95_response_ms",
        "total_errors",
        ratio("_tof", "_rtb", 4).alias("enrichment_rate"),
        ratio("_sup", "_sms", 4).alias("suppression_rate"),
        ratio("_hit", F.col("_sms") - F.col("_sup"), 4).alias("category_match_rate"),
    )


def daily_quality_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_quality(t.pings, t.bid_responses, t.sequence_triggers)


def response_p95_approx(pings: DataFrame, responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 response time per publisher from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group that merges
    across tasks, so a publisher with a large share of the traffic costs no
    more memory than a small one.  ``n`` is exact.
    """
    p = pings.select("id", "publisher_id")
    r = responses.filter(F.col("response_time_ms").isNotNull()).select("ping_id", "response_time_ms")
    j = r.join(p, r["ping_id"] == p["id"], "inner")
    return j.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("response_time_ms", 0.95, accuracy).cast("int").alias("p95_ms"),
    )


def response_p95_approx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return response_p95_approx(t.pings, t.bid_responses)
