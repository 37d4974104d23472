"""The whole way of a ping request: ingest, line-type gate, vertical, lead store, bidding route, SMS follow-up.

Each request ends with one status.  Stored requests become pings and leads, and
each lead gets its two follow-up decisions in the same run.  The SMS decision
depends on earlier sends of the run itself, so the requests of a phone form a
chain (see :mod:`leadframe.plans.sequencing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import add_country_code, list_id_int
from leadframe.operators.gates import with_vertical
from leadframe.operators.joins import first_category
from leadframe.plans.decisions import phones_with_zip
from leadframe.plans.ingest import as_ping_rows, ingest_pings, parse_identity
from leadframe.plans.sequencing import sms_suppression
from leadframe.session import checkpoint_root
from leadframe.settings import DEFAULT_SMS_LIST, SUPPRESSION_DAYS
from leadframe.sources.store import TableStore, new_store

OUTCOME_COLUMNS = ["request_id", "status", "phone", "vertical", "rtb_action", "sms_action", "category_key"]


def screen_requests(raw: DataFrame, publisher_mappings: DataFrame, category_mappings: DataFrame) -> DataFrame:
    """One row per request with its ingested fields, identity, vertical and status.

    A request is 'stored' unless ingest rejects it (its reason is the status), its
    phone has a blocked line type, or publisher or campaign is missing.
    """
    raw = raw.dropDuplicates(["request_id"])
    identity = parse_identity(raw, dedup=False).select("request_id", "spine_id", "line_type", "identity_pass")
    rows = ingest_pings(raw, publisher_mappings, dedup=False, keep=("body", "remote_ip")).join(identity, "request_id", "left")
    status = F.coalesce(
        "reject_reason",
        F.when(~F.col("identity_pass"), "line_type_blocked"),
        F.when(F.col("publisher_id").isNull() | F.col("campaign").isNull(), "incomplete"),
        F.lit("stored"),
    )
    return with_vertical(rows.withColumn("status", status), category_mappings)


def decide_requests(stored: DataFrame, pings: DataFrame, contacts: DataFrame, category_mappings: DataFrame,
                    days: int = SUPPRESSION_DAYS) -> DataFrame:
    """Stored requests with their bidding route, SMS action, and for sends the category and list.

    A phone with a known zip, from ``pings`` or these requests, goes straight to bidding.
    """
    columns = stored.columns
    times = stored.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    recent = contacts.limit(0) if times["first"] is None else contacts.filter(F.col("contacted_at").between(
        F.lit(times["first"]) - F.make_dt_interval(F.lit(days)), F.lit(times["last"])))
    zips = phones_with_zip(pings.select("phone", "zip").unionByName(stored.select("phone", "zip")))
    sms = sms_suppression(
        stored.select(F.col("request_id").alias("id"), "phone", F.col("received_at").alias("created_at"), "campaign"),
        recent, category_mappings, days).select(F.col("id").alias("request_id"), "sms_action")
    category = first_category(category_mappings).select("campaign", "category_key", "list_id")
    sent = F.col("sms_action") == "campaignkit_trigger"
    return (stored.join(zips, F.col("phone") == F.col("_zp"), "left").join(sms, "request_id")
            .join(category, "campaign", "left")
            .select(*columns, F.when(F.col("_zp").isNull(), "top_of_funnel").otherwise("ringba_direct").alias("rtb_action"),
                    "sms_action", F.when(sent, F.col("category_key")).alias("category_key"),
                    F.when(sent, F.col("list_id")).alias("list_id")))


def lead_rows(stored: DataFrame) -> DataFrame:
    """Stored requests in the layout of the lead store; no bid is known yet."""
    top = F.col("rtb_action") == "top_of_funnel"
    return stored.select(
        F.col("lead_id").alias("id"), "ping_id", "vertical", "phone", "zip", "publisher_id", "campaign",
        F.lit("no_response").alias("rtb_status"), F.lit(False).alias("won"),
        F.when(top, "enrichment_needed").otherwise("ringba_direct").alias("seq_state"), top.alias("requires_enrichment"),
        F.col("received_at").alias("created_at"))


def trigger_rows(stored: DataFrame) -> DataFrame:
    """One rtb and one sms trigger per lead."""
    flows = F.explode(F.array(
        F.struct(F.lit("rtb").alias("flow"), F.col("rtb_action").alias("action")),
        F.struct(F.lit("sms").alias("flow"), F.col("sms_action").alias("action")))).alias("_t")
    rows = stored.select("lead_id", "ping_id", "phone", "vertical", "campaign", "category_key", "received_at", flows)
    rtb = F.col("_t.flow") == "rtb"
    return rows.select(
        F.xxhash64("_t.flow", "lead_id").alias("id"), F.col("lead_id").alias("mts_id"), "ping_id", "phone", "vertical", "campaign",
        "_t.flow", "_t.action",
        F.when(rtb, F.col("_t.action") == "top_of_funnel").alias("was_enrichment_required"),
        F.when(~rtb, F.col("_t.action") == "sms_suppressed").alias("was_contacted_30d"),
        F.when(~rtb & (F.col("_t.action") != "sms_suppressed"), F.col("_t.action") != "no_category").alias("was_in_category"),
        F.when(~rtb, F.col("category_key")).alias("category_matched"),
        F.col("received_at").alias("triggered_at"))


def process_pings(store: TableStore, requests: DataFrame) -> DataFrame:
    """Take new requests the whole way and record everything in ``store`` with one commit.

    Written: the status of every request; a quarantine of those not stored, with
    the reason; pings, leads and two triggers per stored request; a contact and an
    outbox row per SMS send.  Requests that an earlier run has handled are skipped,
    so a second run over the same ones stores and sends nothing.  Returns the
    outcomes of this run.
    """
    checkpoint_root(store.spark)
    if store.exists("ping_outcomes"):
        requests = requests.join(store.read("ping_outcomes").select("request_id"), "request_id", "left_anti")
    categories = store.read("category_mappings")
    screened = screen_requests(requests, store.read("publisher_rtb_mappings"), categories).checkpoint()
    stored = screened.filter(F.col("status") == "stored").withColumn("ping_id", F.xxhash64(F.lit("ping"), "request_id")) \
        .withColumn("lead_id", F.xxhash64(F.lit("mid-term"), "ping_id"))
    decided = decide_requests(stored, store.read("pings"), store.read("contact_history"), categories).checkpoint()
    refused = screened.filter(F.col("status") != "stored")
    sent = decided.filter(F.col("sms_action") == "campaignkit_trigger")
    nothing = [F.lit(None).cast("string").alias(c) for c in OUTCOME_COLUMNS[2:]]
    written = store.commit(appended={
        "pings": as_ping_rows(decided, "spine_id", "line_type", F.coalesce("identity_pass", F.lit(True)).alias("identity_pass")),
        "mid_term": lead_rows(decided),
        "sequence_triggers": trigger_rows(decided),
        "contact_history": sent.select(
            F.xxhash64(F.lit("sms-contact"), "lead_id").alias("id"), "phone", F.lit("sms").alias("contact_type"),
            F.lit("sms").alias("channel"), "ping_id", "campaign", "vertical", F.col("received_at").alias("contacted_at")),
        "outbox": sent.select(
            F.col("lead_id").alias("mts_id"), add_country_code(F.col("phone")).alias("phone_cc"),
            list_id_int(F.col("list_id"), DEFAULT_SMS_LIST).alias("list_id"), F.col("category_key").alias("source_url")),
        "ping_quarantine": refused.select("request_id", F.col("status").alias("reason"), "body", "received_at"),
        "ping_outcomes": decided.select(*OUTCOME_COLUMNS).unionByName(refused.select("request_id", "status", *nothing)),
    })
    return written["ping_outcomes"]


def process_pings_job(spark: SparkSession, root: str) -> DataFrame:
    """The outcomes of all raw ping requests below ``root``, recorded in a new store on top of its tables."""
    store = new_store(spark, root, "ping-path")
    return process_pings(store, store.read("ping_bodies"))
