"""Order-dependent lead decisions: 60-second repeat detection and 30-day SMS suppression.

* ``dedup_ttl``: the (phone, zip) first-seen rule, folded per gap-separated
  segment (see :mod:`leadframe.operators.dedup`).
* ``sms_suppression``: a ping is suppressed by an SMS contact or an earlier
  send of its phone within 30 days.  Sends are at most one per 30 days per
  phone, so the send chain is found in a few rounds, each one partial
  aggregation ("first candidate after the last send + 30 days") over the
  candidates; the number of rounds is bounded by the time span / 30 days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.operators.asof import running_max
from leadframe.operators.dedup import ttl_dedup
from leadframe.operators.joins import enabled_categories
from leadframe.session import checkpoint_root
from leadframe.settings import DEDUP_WINDOW_SECONDS, SUPPRESSION_DAYS
from leadframe.sources.tables import Tables


def dedup_ttl(pings: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Per ping: is_dup by the (phone, zip) TTL rule (NULL zip is the text 'null')."""
    p = pings.select("id", "phone", "zip", "created_at").withColumn("_zk", F.coalesce("zip", F.lit("null")))
    out = ttl_dedup(p, ["phone", "_zk"], "created_at", "id", window_seconds)
    return out.select("id", "phone", "zip", "created_at", "is_dup")


def dedup_ttl_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ttl(Tables(spark, root).pings)


def _sms_candidates(pings: DataFrame, contacts: DataFrame, mappings: DataFrame, window_micros: int,
                    bucket_seconds: int) -> DataFrame:
    """Pings with in_category and contact_blocked (an SMS contact within the window, at or before it)."""
    cats = enabled_categories(mappings).select(F.col("campaign").alias("_cc")).distinct()
    p = pings.select("id", "phone", "created_at", "campaign").join(cats, F.col("campaign") == F.col("_cc"), "left")
    p = p.select("id", "phone", "created_at", F.col("_cc").isNotNull().alias("in_category"))
    c = contacts.filter(F.col("contact_type") == "sms").select("phone", F.col("contacted_at").alias("created_at"))
    ev = p.select("phone", "created_at", F.lit(1).alias("_kind"), "id", "in_category",
                  F.lit(None).cast("long").alias("_cval")).unionByName(
        c.select("phone", "created_at", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("id"),
                 F.lit(None).cast("boolean").alias("in_category"), F.unix_micros("created_at").alias("_cval"))
    )
    ev = running_max(ev, ["phone"], "created_at", ["created_at", "_kind", "id"], "_cval", "_last_contact",
                     bucket_seconds, inclusive=True)
    ev = ev.filter(F.col("_kind") == 1).withColumn("_t", F.unix_micros("created_at"))
    blocked = F.coalesce(F.col("_last_contact") >= F.col("_t") - F.lit(window_micros), F.lit(False))
    return ev.select("id", "phone", "created_at", "_t", "in_category", blocked.alias("contact_blocked"))


def sms_sends(candidates: DataFrame, window_micros: int) -> DataFrame:
    """The send chain: per phone, repeatedly the first candidate more than the window after the last send."""
    spark = candidates.sparkSession
    checkpoint_root(spark)
    cand = candidates.filter(F.col("in_category") & ~F.col("contact_blocked")).select("phone", "_t", "id")
    cand = cand.checkpoint()
    rounds = []
    anchors = None
    while True:
        if anchors is None:
            pool = cand
        else:
            pool = cand.join(anchors, "phone", "inner").filter(F.col("_t") - F.col("_anchor") > F.lit(window_micros))
        # Each round's sends are checkpointed, so the next round's lineage stays one join deep.
        nxt = pool.groupBy("phone").agg(F.min(F.struct("_t", "id")).alias("_s")).select(
            "phone", F.col("_s._t").alias("_t"), F.col("_s.id").alias("id")
        ).checkpoint()
        if nxt.isEmpty():
            break
        rounds.append(nxt.select("id"))
        anchors = nxt.select("phone", F.col("_t").alias("_anchor"))
    if not rounds:
        return cand.limit(0).select("id")
    return reduce(DataFrame.unionByName, rounds)


def sms_suppression(pings: DataFrame, contacts: DataFrame, mappings: DataFrame,
                    days: int = SUPPRESSION_DAYS, bucket_seconds: int = 3600) -> DataFrame:
    """Per ping, in (created_at, id) order per phone: 'sms_suppressed', 'no_category' or 'campaignkit_trigger'."""
    w = int(days * 86400 * 1_000_000)
    cand = _sms_candidates(pings, contacts, mappings, w, bucket_seconds).checkpoint()
    sends = sms_sends(cand, w).withColumn("_is_send", F.lit(True))
    d = cand.join(sends, "id", "left").withColumn(
        "_send_t", F.when(F.col("_is_send"), F.col("_t"))
    )
    d = running_max(d, ["phone"], "created_at", ["created_at", "id"], "_send_t", "_prev_send", bucket_seconds,
                    inclusive=False)
    by_send = F.coalesce(F.col("_prev_send") >= F.col("_t") - F.lit(w), F.lit(False))
    action = (
        F.when(F.col("contact_blocked") | by_send, "sms_suppressed")
        .when(~F.col("in_category"), "no_category")
        .otherwise("campaignkit_trigger")
    )
    return d.select("id", "phone", "created_at", action.alias("sms_action"))


def sms_suppression_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sms_suppression(t.pings, t.contact_history, t.category_mappings)
