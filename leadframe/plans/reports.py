"""Per-key reports over the stored tables.

All of them are grouped aggregations (partial aggregation before the shuffle)
or joins of pre-aggregated sides, so a hot phone or zip never turns into one
oversized task or a pairwise join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadframe.functions.columns import (
    as_of_ts,
    count_if,
    ratio,
    seconds_between,
    weekday_sun1,
)
from leadframe.settings import MID_TERM_RETENTION_DAYS, PING_URL_BASE, VERTICALS
from leadframe.sources.tables import LEAD_TABLES, Tables


# --------------------------------------------------------------- last action
def last_action(triggers: DataFrame) -> DataFrame:
    """Per phone: lexically greatest action, and the action of the latest trigger."""
    a = triggers.groupBy("phone").agg(
        F.max("action").alias("max_action"),
        F.max(F.struct("triggered_at", "id", "action")).alias("_l"),
    )
    return a.select(
        "phone", "max_action", F.col("_l.action").alias("latest_action"), F.col("_l.triggered_at").alias("latest_at")
    )


def last_action_job(spark: SparkSession, root: str) -> DataFrame:
    return last_action(Tables(spark, root).sequence_triggers)


# ---------------------------------------------------------- mapping activity
def mapping_activity(mappings: DataFrame, pings: DataFrame, url_base: str = PING_URL_BASE) -> DataFrame:
    """For each route mapping: pings that used its route id, when last, and its replay URL.

    Pings are aggregated by campaign first (partial aggregation), then the
    small mapping table is joined to that aggregate.
    """
    used = pings.groupBy(F.col("campaign").alias("_campaign")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("created_at").alias("last_seen_at")
    )
    m = mappings.select("rtb_id", "publisher_id", "enabled")
    j = m.join(used, m["rtb_id"] == used["_campaign"], "left")
    return j.select(
        "rtb_id",
        "publisher_id",
        "enabled",
        F.coalesce("_n", F.lit(0)).cast("long").alias("total_pings"),
        "last_seen_at",
        F.concat(F.lit(url_base), F.col("rtb_id")).alias("ping_url"),
    )


def mapping_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mapping_activity(t.publisher_rtb_mappings, t.pings)


# -------------------------------------------------------- expiry by vertical
def is_expired(created_at, as_of: str | None = None, days: int = MID_TERM_RETENTION_DAYS):
    """created_at + days < now (strict)."""
    return (created_at + F.make_dt_interval(F.lit(days))) < as_of_ts(as_of)


def expired_by_vertical(mid_term: DataFrame, as_of: str | None = None) -> DataFrame:
    """Expired and remaining stored leads for each of the four verticals (zeros included)."""
    exp = is_expired(F.col("created_at"), as_of)
    counts = mid_term.groupBy("vertical").agg(count_if(exp).alias("_e"), count_if(~exp).alias("_r"))
    spark = mid_term.sparkSession
    all_v = spark.createDataFrame([(v,) for v in VERTICALS], "vertical string")
    j = all_v.join(counts, "vertical", "left")
    return j.select(
        "vertical",
        F.coalesce("_e", F.lit(0)).cast("long").alias("expired"),
        F.coalesce("_r", F.lit(0)).cast("long").alias("remaining"),
    )


def expired_by_vertical_job(spark: SparkSession, root: str) -> DataFrame:
    return expired_by_vertical(Tables(spark, root).mid_term)


# --------------------------------------------------------------- SMS tally
def sms_tally(triggers: DataFrame) -> DataFrame:
    """Per UTC day of SMS decisions: processed, sent, failed, suppressed, no category."""
    t = triggers.filter(F.col("flow") == "sms")
    trig = F.col("action") == "campaignkit_trigger"
    ok = F.coalesce(F.col("external_status_code").between(200, 299), F.lit(False))
    return t.groupBy(F.to_date("triggered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("processed"),
        count_if(trig & ok).alias("sent"),
        count_if(trig & ~ok).alias("failed"),
        count_if(F.col("action") == "sms_suppressed").alias("suppressed"),
        count_if(F.col("action") == "no_category").alias("no_category"),
    )


def sms_tally_job(spark: SparkSession, root: str) -> DataFrame:
    return sms_tally(Tables(spark, root).sequence_triggers)


# ------------------------------------------------------------- table counts
def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of several tables as one relation (one global aggregate per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return table_counts({name: t.get(name) for name in LEAD_TABLES})


# ------------------------------------------------------- integrity checks
def response_integrity_check(pings: DataFrame, responses: DataFrame, mid_term: DataFrame) -> DataFrame:
    """Pings with more than one bid response or more than one stored lead row."""
    r = responses.groupBy(F.col("ping_id").alias("_id")).agg(F.count(F.lit(1)).alias("responses"))
    m = (
        mid_term.filter(F.col("ping_id").isNotNull())
        .groupBy(F.col("ping_id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    bad = r.join(m, "_id", "full").filter((F.col("responses") > 1) | (F.col("stored") > 1))
    p = pings.select("id")
    j = p.join(bad, p["id"] == bad["_id"], "inner")
    return j.select(
        "id",
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
    )


def response_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return response_integrity_check(t.pings, t.bid_responses, t.mid_term)


# ---------------------------------------------------------------- phone sets
def phone_sets(mid_term: DataFrame, list_contacts: DataFrame) -> DataFrame:
    """Per phone: sorted distinct verticals, campaigns and lists, enrollment and opt-out.

    The distinct values are reduced per (phone, value) first, so each phone's
    arrays hold distinct values only, never a phone's raw rows.
    """
    verts = mid_term.filter(F.col("vertical").isNotNull()).select("phone", "vertical").distinct()
    camps = mid_term.filter(F.col("campaign").isNotNull()).select("phone", "campaign").distinct()
    v = verts.groupBy("phone").agg(F.array_sort(F.collect_list("vertical")).alias("verticals_seen"))
    c = camps.groupBy("phone").agg(F.array_sort(F.collect_list("campaign")).alias("campaigns_seen"))
    lists = list_contacts.filter(F.col("list_id").isNotNull()).select("phone", "list_id").distinct()
    li = lists.groupBy("phone").agg(F.array_sort(F.collect_list("list_id")).alias("list_ids"))
    st = list_contacts.groupBy("phone").agg(
        count_if(F.col("enroll_status").isin("enrolled", "active")).alias("enrolled_count"),
        F.max(F.col("enroll_status") == "opted_out").alias("opted_out"),
    )
    phones = mid_term.select("phone").union(list_contacts.select("phone")).distinct()
    out = phones.join(v, "phone", "left").join(c, "phone", "left").join(li, "phone", "left").join(st, "phone", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "phone",
        F.coalesce("verticals_seen", empty).alias("verticals_seen"),
        F.coalesce("campaigns_seen", empty).alias("campaigns_seen"),
        F.coalesce("list_ids", empty).alias("list_ids"),
        F.coalesce("enrolled_count", F.lit(0)).cast("long").alias("enrolled_count"),
        F.coalesce("opted_out", F.lit(False)).alias("opted_out"),
    )


def phone_sets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return phone_sets(t.mid_term, t.list_contacts)


# ------------------------------------------------------------ geo breakdown
def _mode(counts: DataFrame, key: str, value: str, n: str, out: str) -> DataFrame:
    """The value with the highest count per key, ties to the smaller value.

    ``counts`` holds one row per (key, value), so the group is bounded by the
    value domain (hours, weekdays, channels).
    """
    best = counts.groupBy(key).agg(F.max(F.struct(F.col(n), (-F.col(value)).alias("_neg"))).alias("_b"))
    return best.select(key, (-F.col("_b._neg")).cast("int").alias(out))


def geo_breakdown(mid_term: DataFrame, messages: DataFrame, pings: DataFrame) -> DataFrame:
    """Per stored zip: counts by vertical, busiest hour and weekday, SMS response rate."""
    m = mid_term.filter(F.col("zip").isNotNull()).select("zip", "vertical", "created_at")
    vc = m.groupBy("zip", "vertical").agg(F.count(F.lit(1)).alias("_n"))
    vmap = vc.groupBy("zip").agg(
        F.map_from_entries(F.collect_list(F.struct("vertical", "_n"))).alias("vertical_counts")
    )
    hours = m.groupBy("zip", F.hour("created_at").alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    days = m.groupBy("zip", weekday_sun1("created_at").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    bh = _mode(hours, "zip", "_h", "_n", "best_hour")
    bd = _mode(days, "zip", "_d", "_n", "best_weekday")
    # SMS messages pre-aggregated per phone, then spread to the zips the phone used.
    msg = messages.filter(F.col("channel") == "sms").groupBy(F.col("phone").alias("_mp")).agg(
        F.count(F.lit(1)).alias("_all"), count_if(F.col("status") == "responded").alias("_resp")
    )
    pz = pings.filter(F.col("zip").isNotNull()).select(F.col("phone").alias("_pp"), F.col("zip").alias("_z")).distinct()
    zr = (
        pz.join(msg, pz["_pp"] == msg["_mp"], "inner")
        .groupBy(F.col("_z").alias("zip"))
        .agg(F.sum("_all").alias("_all"), F.sum("_resp").alias("_resp"))
    )
    out = vmap.join(bh, "zip").join(bd, "zip").join(zr, "zip", "left")
    return out.select(
        "zip", "vertical_counts", "best_hour", "best_weekday", ratio("_resp", "_all", 4).alias("sms_response_rate")
    )


def geo_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_breakdown(t.mid_term, t.messages, t.pings)


# ---------------------------------------------------- messaging performance
def messaging_performance(messages: DataFrame) -> DataFrame:
    """Outbound delivery funnel per (channel, vertical, campaign) with rates and response delay."""
    m = messages.filter(F.col("direction") == "outbound")
    st = F.col("status")
    both = F.col("responded_at").isNotNull() & F.col("sent_at").isNotNull()
    a = m.groupBy("channel", "vertical", "campaign").agg(
        count_if(F.col("sent_at").isNotNull()).alias("sent"),
        count_if(st.isin("delivered", "responded", "opted_out")).alias("delivered"),
        count_if(st == "failed").alias("failed"),
        count_if(st == "responded").alias("responses"),
        count_if(st == "opted_out").alias("opt_outs"),
        F.avg(F.when(both, seconds_between("responded_at", "sent_at") / F.lit(3600.0))).alias("avg_response_hours"),
    )
    return a.select(
        "channel", "vertical", "campaign", "sent", "delivered", "failed", "responses", "opt_outs",
        ratio("delivered", "sent", 4).alias("delivery_rate"),
        ratio("responses", "delivered", 4).alias("response_rate"),
        "avg_response_hours",
    )


def messaging_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return messaging_performance(Tables(spark, root).messages)


# --------------------------------------------------------- contact schedule
def contact_schedule(messages: DataFrame) -> DataFrame:
    """Best channel, hour and weekday per phone from its responded messages, with confidence."""
    r = messages.filter((F.col("status") == "responded") & F.col("responded_at").isNotNull()).select(
        "phone", "channel", F.hour("responded_at").alias("_h"), weekday_sun1("responded_at").alias("_d")
    )
    samples = r.groupBy("phone").agg(F.count(F.lit(1)).alias("samples"))
    ch = r.groupBy("phone", "channel").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (phone, channel): the window sorts at most a few channels per phone.
    ch_rank = ch.withColumn(
        "_r", F.row_number().over(Window.partitionBy("phone").orderBy(F.desc("_n"), F.asc("channel")))
    ).filter("_r = 1").select("phone", F.col("channel").alias("best_channel"))
    hours = r.groupBy("phone", "_h").agg(F.count(F.lit(1)).alias("_n"))
    bh = hours.groupBy("phone").agg(F.max(F.struct(F.col("_n"), (-F.col("_h")).alias("_neg"))).alias("_b")).select(
        "phone", (-F.col("_b._neg")).cast("int").alias("best_hour"), F.col("_b._n").alias("_at_best")
    )
    days = r.groupBy("phone", "_d").agg(F.count(F.lit(1)).alias("_n"))
    bd = _mode(days, "phone", "_d", "_n", "best_weekday")
    out = samples.join(ch_rank, "phone").join(bh, "phone").join(bd, "phone")
    return out.select(
        "phone", "best_channel", "best_hour", "best_weekday", "samples",
        ratio("_at_best", "samples", 4).alias("confidence"),
    )


def contact_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_schedule(Tables(spark, root).messages)


__all__ = [
    "last_action", "mapping_activity", "expired_by_vertical", "sms_tally", "table_counts",
    "response_integrity_check", "phone_sets", "geo_breakdown", "messaging_performance",
    "contact_schedule",
]


# ------------------------------------------------------------------ funnel
def daily_funnel(raw: DataFrame, ingested: DataFrame, pings: DataFrame, responses: DataFrame,
                 triggers: DataFrame, postbacks: DataFrame) -> DataFrame:
    """Per UTC day, the lead funnel: requests, accepted, stored, bids, wins, SMS sends, postbacks.

    Every stage is aggregated to one row per day first (partial aggregation),
    then the day rows are joined, so the join is over days, not over leads.
    """
    def per_day(df: DataFrame, ts: str, name: str, cond=None) -> DataFrame:
        d = df if cond is None else df.filter(cond)
        return d.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias(name))

    parts = [
        per_day(raw.dropDuplicates(["request_id"]), "received_at", "requests"),
        per_day(ingested, "received_at", "accepted", F.col("accepted")),
        per_day(pings, "created_at", "stored_pings"),
        per_day(responses, "created_at", "bids", F.col("bid_amount").isNotNull()),
        per_day(responses, "created_at", "wins", F.col("won")),
        per_day(triggers, "triggered_at", "sms_sends",
                (F.col("flow") == "sms") & (F.col("action") == "campaignkit_trigger")),
        per_day(postbacks, "received_at", "postbacks", F.col("reject_reason").isNull()),
    ]
    out = reduce(lambda a, b: a.join(b, "day", "full"), parts)
    counts = ["requests", "accepted", "stored_pings", "bids", "wins", "sms_sends", "postbacks"]
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def daily_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    from leadframe.plans.ingest import ingest_pings, ingest_postbacks

    t = Tables(spark, root)
    return daily_funnel(t.ping_bodies, ingest_pings(t.ping_bodies, t.publisher_rtb_mappings), t.pings,
                        t.bid_responses, t.sequence_triggers, ingest_postbacks(t.postbacks))


# ------------------------------------------------------------------- buyers
def buyer_performance(responses: DataFrame) -> DataFrame:
    """Per buyer (NULL a group): answers, bids, wins, win rate, average and won bid value, response time."""
    has_bid = F.col("bid_amount").isNotNull()
    a = responses.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("responses"),
        count_if(has_bid).alias("bids"),
        count_if(F.col("won")).alias("wins"),
        (F.sum("bid_amount").cast("double") / F.count("bid_amount")).alias("avg_bid"),
        F.coalesce(F.sum(F.when(F.col("won"), F.col("bid_amount"))).cast("double"), F.lit(0.0)).alias("won_revenue"),
        F.avg("response_time_ms").alias("avg_response_ms"),
    )
    return a.select("buyer_id", "responses", "bids", "wins", ratio("wins", "bids", 4).alias("win_rate"), "avg_bid",
                    "won_revenue", "avg_response_ms")


def buyer_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_performance(Tables(spark, root).bid_responses)


def publisher_resale(pings: DataFrame) -> DataFrame:
    """Per pair of publishers, the phones that the later one sent after the earlier one, and their share of its phones.

    Pings are first reduced to one row per publisher and phone, so the join makes at most
    one row per phone and pair of publishers, however many pings a phone has.
    """
    first = pings.where("publisher_id is not null").groupBy("phone", "publisher_id").agg(F.min(F.struct("created_at", "id")).alias("first_ping"))
    phones = first.groupBy(F.col("publisher_id").alias("later_publisher")).agg(F.count("*").alias("later_phones"))
    earlier = first.select("phone", F.col("publisher_id").alias("earlier_publisher"), F.col("first_ping").alias("earlier_ping"))
    later = first.select("phone", F.col("publisher_id").alias("later_publisher"), "first_ping")
    resold = earlier.join(later, "phone").where("earlier_publisher <> later_publisher and earlier_ping < first_ping")
    pairs = resold.groupBy("earlier_publisher", "later_publisher").agg(F.count("*").alias("resold_phones"))
    return pairs.join(phones, "later_publisher").select(
        "earlier_publisher", "later_publisher", "resold_phones", "later_phones", (F.col("resold_phones") / F.col("later_phones")).alias("resale_share"))


def publisher_resale_job(spark: SparkSession, root: str) -> DataFrame:
    return publisher_resale(Tables(spark, root).pings)
