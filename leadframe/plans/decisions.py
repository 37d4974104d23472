"""Follow-up decisions for stored leads, as set operations over whole tables.

* rtb decision: does any ping of the lead's phone carry a zip?  The phones
  with a known zip are one aggregation over pings, joined back by phone.
* SMS decision: was the phone texted within the suppression window, and does
  the lead's campaign have an enabled category?  Both are joins against
  pre-reduced tables (one row per phone, one row per campaign).
* SMS batch: latest ping per phone (an aggregation, not a window), mapped
  campaign, not recently texted, oldest first.

Writes (triggers, contacts, outbox) are appends keyed by the run, so a rerun
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import add_country_code, days_before, list_id_int
from leadframe.operators.joins import enabled_categories, first_category
from leadframe.operators.latest import latest_by
from leadframe.session import checkpoint_root
from leadframe.settings import DEFAULT_AS_OF, DEFAULT_SMS_LIST, SMS_BATCH_LIMIT, SUPPRESSION_DAYS
from leadframe.sources.store import TableStore, new_store
from leadframe.sources.tables import Tables


def phones_with_zip(pings: DataFrame) -> DataFrame:
    """Distinct phones having at least one ping with a zip.

    Written out, so that Spark can split a phone with very many leads in the join that follows.
    """
    checkpoint_root(pings.sparkSession)
    return pings.filter(F.col("zip").isNotNull()).select(F.col("phone").alias("_zp")).distinct().checkpoint()


def recently_contacted(contacts: DataFrame, as_of: str | None = None, days: int = SUPPRESSION_DAYS,
                       contact_type: str = "sms") -> DataFrame:
    """Distinct phones with a contact of ``contact_type`` at or after now minus ``days``, written out as above."""
    checkpoint_root(contacts.sparkSession)
    c = contacts.filter(
        (F.col("contact_type") == contact_type) & (F.col("contacted_at") >= days_before(as_of, days))
    )
    return c.select(F.col("phone").alias("_rp")).distinct().checkpoint()


def decide_rtb(mid_term: DataFrame, pings: DataFrame) -> DataFrame:
    """Per stored lead: whether zip enrichment is needed before direct bidding."""
    z = phones_with_zip(pings)
    j = mid_term.select("id", "phone").join(z, F.col("phone") == F.col("_zp"), "left")
    needed = F.col("_zp").isNull()
    return j.select(
        "id",
        "phone",
        needed.alias("enrichment_needed"),
        F.when(needed, "top_of_funnel").otherwise("ringba_direct").alias("rtb_action"),
        F.when(needed, "enrichment_needed").otherwise("ringba_direct").alias("next_state"),
    )


def record_rtb(store: TableStore, as_of: str | None = None) -> DataFrame:
    """Decide the bidding route of every stored lead, set its state and append an rtb trigger; returns the decisions."""
    checkpoint_root(store.spark)
    leads = store.read("mid_term")
    decided = decide_rtb(leads, store.read("pings")).checkpoint()
    store.commit(replaced={"mid_term": with_seq_state(leads, decided)},
                 appended={"sequence_triggers": rtb_triggers(decided, leads, as_of)})
    return decided


def decide_rtb_job(spark: SparkSession, root: str) -> DataFrame:
    return record_rtb(new_store(spark, root, "decide-rtb"))


def _sms_evidence(leads: DataFrame, contacts: DataFrame, mappings: DataFrame, as_of: str | None,
                  days: int) -> DataFrame:
    rc = recently_contacted(contacts, as_of, days)
    fc = (first_category(mappings).select(
        F.col("campaign").alias("_fc_campaign"), F.col("category_key").alias("_fc_key"),
        F.col("list_id").alias("_fc_list")))
    j = leads.join(rc, F.col("phone") == F.col("_rp"), "left").join(
        fc, F.col("campaign") == F.col("_fc_campaign"), "left"
    )
    contacted = F.col("_rp").isNotNull()
    in_cat = F.col("_fc_campaign").isNotNull()
    action = F.when(contacted, "sms_suppressed").when(~in_cat, "no_category").otherwise("campaignkit_trigger")
    return j.withColumn("contacted_recently", contacted).withColumn("in_category", in_cat).withColumn(
        "sms_action", action
    )


def decide_sms(mid_term: DataFrame, contacts: DataFrame, mappings: DataFrame, as_of: str | None = None,
               days: int = SUPPRESSION_DAYS, default_list: int = DEFAULT_SMS_LIST) -> DataFrame:
    """Per stored lead: suppressed by a recent SMS contact, no category, or trigger with a category."""
    j = _sms_evidence(mid_term.select("id", "phone", "campaign"), contacts, mappings, as_of, days)
    trig = F.col("sms_action") == "campaignkit_trigger"
    return j.select(
        "id",
        "phone",
        "contacted_recently",
        "sms_action",
        F.when(trig, F.col("_fc_key")).alias("category_key"),
        F.when(trig, list_id_int(F.col("_fc_list"), default_list)).alias("list_id"),
    )


def record_sms(store: TableStore, as_of: str | None = None) -> DataFrame:
    """Decide the SMS follow-up of every stored lead; returns the decisions.

    Appended: an sms trigger per lead, and a contact and an outbox row per triggered one.
    """
    checkpoint_root(store.spark)
    leads = store.read("mid_term")
    decided = decide_sms(leads, store.read("contact_history"), store.read("category_mappings"), as_of).checkpoint()
    store.commit(appended={"sequence_triggers": sms_triggers(decided, leads, as_of),
                           "contact_history": sent_contacts(decided, leads, as_of), "outbox": build_outbox(decided)})
    return decided


def decide_sms_job(spark: SparkSession, root: str) -> DataFrame:
    return record_sms(new_store(spark, root, "decide-sms"))


def evaluate_decisions(mid_term: DataFrame, pings: DataFrame, contacts: DataFrame, mappings: DataFrame,
                       as_of: str | None = None, days: int = SUPPRESSION_DAYS) -> DataFrame:
    """Dry run of both decisions per stored lead with their evidence; writes nothing."""
    leads = mid_term.select("id", "phone", "campaign")
    z = phones_with_zip(pings)
    j = _sms_evidence(leads.join(z, F.col("phone") == F.col("_zp"), "left"), contacts, mappings, as_of, days)
    known = F.col("_zp").isNotNull()
    return j.select(
        "id",
        known.alias("has_known_zip"),
        "contacted_recently",
        "in_category",
        F.when(known, "ringba_direct").otherwise("top_of_funnel").alias("rtb_action"),
        "sms_action",
        F.when(F.col("sms_action") == "campaignkit_trigger", F.col("_fc_key")).alias("category_key"),
    )


def evaluate_decisions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return evaluate_decisions(t.mid_term, t.pings, t.contact_history, t.category_mappings)


def build_outbox(decisions: DataFrame) -> DataFrame:
    """Outbound campaign requests for triggered SMS decisions (country code, list, category source)."""
    d = decisions.filter(F.col("sms_action") == "campaignkit_trigger")
    return d.select(
        F.col("id").alias("mts_id"),
        add_country_code(F.col("phone")).alias("phone_cc"),
        F.col("list_id").cast("int").alias("list_id"),
        F.col("category_key").alias("source_url"),
    )


def build_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    """The outbox rows that the SMS decisions append."""
    store = new_store(spark, root, "outbox")
    record_sms(store)
    return store.read("outbox")


def apply_seq_state(mid_term: DataFrame, pings: DataFrame) -> DataFrame:
    """Stored leads with seq_state set from the rtb decision; other columns unchanged."""
    return with_seq_state(mid_term, decide_rtb(mid_term, pings))


def with_seq_state(mid_term: DataFrame, decided: DataFrame) -> DataFrame:
    """Stored leads with the next_state of their rtb decision."""
    d = decided.select(F.col("id").alias("_d_id"), "next_state")
    j = mid_term.join(d, F.col("id") == F.col("_d_id"), "left")
    cols = [F.coalesce("next_state", "seq_state").alias("seq_state") if c == "seq_state" else F.col(c)
            for c in mid_term.columns]
    return j.select(*cols)


def apply_seq_state_job(spark: SparkSession, root: str) -> DataFrame:
    """The lead store as rewritten with the new states."""
    store = new_store(spark, root, "seq-state")
    leads = store.commit(replaced={"mid_term": apply_seq_state(store.read("mid_term"), store.read("pings"))})["mid_term"]
    return leads.select("id", "vertical", "seq_state")


# ----------------------------------------------------------------- SMS batch
def sms_eligible(pings: DataFrame, mappings: DataFrame, contacts: DataFrame, as_of: str | None = None,
                 days: int = SUPPRESSION_DAYS, limit: int | None = SMS_BATCH_LIMIT) -> DataFrame:
    """Oldest eligible (latest ping per phone, mapped campaign, not texted recently) batch rows.

    The latest ping per phone is a partial aggregation; a phone with many
    pings costs no more than its partial results.  One row per enabled
    mapping of the campaign, so a phone can appear more than once.
    """
    latest = latest_by(pings, ["phone"], ["created_at", "id"], ["campaign"])
    latest = latest.select("phone", F.col("id").alias("ping_id"), "campaign", "created_at")
    cat = (enabled_categories(mappings).select(
        F.col("campaign").alias("_m_campaign"), "category_key", "list_id", F.col("vertical")))
    j = latest.join(cat, F.col("campaign") == F.col("_m_campaign"), "inner")
    rc = recently_contacted(contacts, as_of, days)
    j = j.join(rc, F.col("phone") == F.col("_rp"), "left_anti")
    out = j.select("ping_id", "phone", "campaign", "vertical", "created_at", "category_key", "list_id")
    out = out.orderBy("created_at", "ping_id", "category_key")
    return out.limit(limit) if limit is not None else out


def sms_eligible_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sms_eligible(t.pings, t.category_mappings, t.contact_history)


def batch_outbox(selection: DataFrame, default_list: int = DEFAULT_SMS_LIST) -> DataFrame:
    """Outbox rows of a batch selection."""
    return selection.select(
        "ping_id",
        add_country_code(F.col("phone")).alias("phone_cc"),
        list_id_int(F.col("list_id"), default_list).alias("list_id"),
        F.col("category_key").alias("source_url"),
    )


def batch_records(selection: DataFrame, as_of: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Contact-history and trigger rows recording a sent batch (ids derived from ping ids)."""
    now = F.to_timestamp(F.lit(as_of)) if as_of else F.current_timestamp()
    contacts = selection.select(
        F.xxhash64(F.lit("sms-batch-contact"), "ping_id", "category_key").alias("id"),
        "phone",
        F.lit("sms").alias("contact_type"),
        F.lit("sms").alias("channel"),
        "ping_id",
        "campaign",
        "vertical",
        now.alias("contacted_at"),
    ).dropDuplicates(["phone", "ping_id"])
    triggers = selection.select(
        F.xxhash64(F.lit("sms-batch-trigger"), "ping_id", "category_key").alias("id"),
        F.lit(None).cast("long").alias("mts_id"),
        "ping_id",
        "phone",
        "vertical",
        "campaign",
        F.lit("sms").alias("flow"),
        F.lit("campaignkit_trigger").alias("action"),
        F.col("category_key").alias("category_matched"),
        now.alias("triggered_at"),
    )
    return contacts, triggers


def sms_batch(pings: DataFrame, mappings: DataFrame, contacts: DataFrame, as_of: str | None = None,
              days: int = SUPPRESSION_DAYS, limit: int = SMS_BATCH_LIMIT) -> DataFrame:
    """Outbox rows of the eligible batch."""
    return batch_outbox(sms_eligible(pings, mappings, contacts, as_of, days, limit))


def run_sms_batch(spark: SparkSession, root: str, store: str, as_of: str | None = None,
                  run_id: str = "0", limit: int = SMS_BATCH_LIMIT) -> dict:
    """Execute one batch: write outbox, contacts and triggers under ``store``; return the tally.

    Contacts already recorded under ``store`` by other runs count for the
    suppression check, so a second run at the same clock texts nobody twice.
    A rerun of the same ``run_id`` chooses the same phones again.
    """
    from leadframe.sources.sinks import path_exists, read_batches, write_batch

    as_of = as_of or DEFAULT_AS_OF
    t = Tables(spark, root)
    contacts = t.contact_history
    recorded = f"{store}/contact_history"
    if path_exists(spark, recorded):
        contacts = contacts.unionByName(
            read_batches(spark, recorded).where(F.col("batch").cast("string") != str(run_id)).drop("batch"), allowMissingColumns=True
        )
    sel = sms_eligible(t.pings, t.category_mappings, contacts, as_of, limit=limit)
    sel = sel.persist()
    try:
        new_contacts, triggers = batch_records(sel, as_of)
        write_batch(batch_outbox(sel), f"{store}/outbox", run_id)
        write_batch(new_contacts, recorded, run_id)
        write_batch(triggers, f"{store}/sequence_triggers", run_id)
        n = sel.count()
    finally:
        sel.unpersist()
    return {"processed": n, "sent": n, "failed": 0}


def record_sms_batch(store: TableStore, as_of: str | None = None, limit: int = SMS_BATCH_LIMIT) -> DataFrame:
    """Send one batch: append its outbox rows, contacts, triggers and tally in one commit; returns the outbox rows in order."""
    checkpoint_root(store.spark)
    as_of = as_of or DEFAULT_AS_OF
    chosen = sms_eligible(store.read("pings"), store.read("category_mappings"), store.read("contact_history"), as_of, limit=limit).checkpoint()
    contacts, triggers = batch_records(chosen, as_of)
    tally = chosen.agg(F.count(F.lit(1)).alias("processed"), F.count(F.lit(1)).alias("sent"), F.lit(0).cast("long").alias("failed"))
    store.commit(appended={"outbox": batch_outbox(chosen), "contact_history": contacts, "sequence_triggers": triggers,
                           "sms_batches": tally.withColumn("sent_at", F.to_timestamp(F.lit(as_of)))})
    return batch_outbox(chosen)


def sms_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return record_sms_batch(new_store(spark, root, "sms-batch"))


def sms_targets(requests: DataFrame, pings: DataFrame, mappings: DataFrame,
                default_list: int = DEFAULT_SMS_LIST) -> DataFrame:
    """Resolve SMS requests (by ping id, or by phone and campaign) to a ping with its category and list.

    A request with ``ping_id`` uses that ping; otherwise the latest ping of its
    (phone, campaign).  The category is the campaign's enabled mapping with the
    smallest key.  Requests that resolve to no ping keep NULL ping columns.
    """
    p = pings.select(F.col("id").alias("_pid"), F.col("phone").alias("_pphone"),
                     F.col("campaign").alias("_pcampaign"))
    # The two kinds of request are resolved apart, so that neither shuffles the other's NULL keys.
    by_id = requests.filter(F.col("ping_id").isNotNull()).join(p, F.col("ping_id") == F.col("_pid"), "left")
    latest = latest_by(pings.filter(F.col("campaign").isNotNull()), ["phone", "campaign"], ["created_at", "id"], [],
                       prefix="_l_")
    latest = latest.select(F.col("phone").alias("_lphone"), F.col("campaign").alias("_lcampaign"), "_l_id")
    by_phone = requests.filter(F.col("ping_id").isNull()).join(
        latest, (F.col("phone") == F.col("_lphone")) & (F.col("campaign") == F.col("_lcampaign")), "left")
    resolved = ["resolved_ping_id", "resolved_phone", "resolved_campaign"]
    j = by_id.select("request_id", "_pid", "_pphone", "_pcampaign").toDF("request_id", *resolved).unionByName(
        by_phone.select("request_id", "_l_id", "_lphone", "_lcampaign").toDF("request_id", *resolved))
    fc = first_category(mappings)
    j = j.join(fc, F.col("resolved_campaign") == F.col("campaign"), "left")
    return j.select(
        "request_id",
        F.col("resolved_ping_id").alias("ping_id"),
        F.col("resolved_phone").alias("phone"),
        F.col("resolved_campaign").alias("campaign"),
        "category_key",
        "vertical",
        F.when(F.col("category_key").isNotNull(), list_id_int(F.col("list_id"), default_list)).alias("list_id"),
    )


# --------------------------------------------------------------- recording
def _trigger(leads: DataFrame, decided: DataFrame, flow: str, action: str, evidence: dict, as_of: str | None) -> DataFrame:
    """One audit row of a flow per stored lead; ids are derived from the lead id."""
    d = decided.select(F.col("id").alias("_d_id"), F.col(action).alias("action"), *(c.alias(k) for k, c in evidence.items()))
    rows = leads.select("id", "ping_id", "phone", "vertical", "campaign").join(d, F.col("id") == F.col("_d_id"))
    return rows.select(
        F.xxhash64(F.lit(f"{flow}-trigger"), "id").alias("id"), F.col("id").alias("mts_id"), "ping_id", "phone", "vertical",
        "campaign", F.lit(flow).alias("flow"), "action", *evidence, F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF)).alias("triggered_at"))


def rtb_triggers(decided: DataFrame, leads: DataFrame, as_of: str | None = None) -> DataFrame:
    """The rtb trigger of each stored lead."""
    return _trigger(leads, decided, "rtb", "rtb_action", {"was_enrichment_required": F.col("enrichment_needed")}, as_of)


def sms_triggers(decided: DataFrame, leads: DataFrame, as_of: str | None = None) -> DataFrame:
    """The sms trigger of each stored lead; the category is looked up only for leads that are not suppressed."""
    looked_up = F.when(F.col("sms_action") != "sms_suppressed", F.col("sms_action") != "no_category")
    return _trigger(leads, decided, "sms", "sms_action", {
        "was_contacted_30d": F.col("contacted_recently"), "was_in_category": looked_up, "category_matched": F.col("category_key")}, as_of)


def sent_contacts(decided: DataFrame, leads: DataFrame, as_of: str | None = None) -> DataFrame:
    """An SMS contact for each triggered decision."""
    sent = decided.filter(F.col("sms_action") == "campaignkit_trigger").select(F.col("id").alias("_d_id"))
    return leads.join(sent, F.col("id") == F.col("_d_id")).select(
        F.xxhash64(F.lit("sms-contact"), "id").alias("id"), "phone", F.lit("sms").alias("contact_type"), F.lit("sms").alias("channel"),
        "ping_id", "campaign", "vertical", F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF)).alias("contacted_at"))


def run_decisions(spark: SparkSession, root: str, store: str, as_of: str | None = None, run_id: str = "0") -> dict:
    """Decide every stored lead and record it: new lead-store version with seq_state, one rtb and one
    sms trigger per lead, an SMS contact and an outbox row per triggered lead.

    Outputs go to ``store/<table>/batch=<run_id>`` (and a new version of
    ``store/mid_term``), so rerunning a run id replaces its own rows.
    """
    from leadframe.sources.sinks import VersionedTable, write_batch

    t = Tables(spark, root)
    rtb = decide_rtb(t.mid_term, t.pings).persist()
    sms = decide_sms(t.mid_term, t.contact_history, t.category_mappings, as_of).persist()
    try:
        VersionedTable(spark, f"{store}/mid_term").commit(with_seq_state(t.mid_term, rtb), ["vertical"])
        triggers = rtb_triggers(rtb, t.mid_term, as_of).unionByName(sms_triggers(sms, t.mid_term, as_of), allowMissingColumns=True)
        write_batch(triggers, f"{store}/sequence_triggers", run_id)
        write_batch(sent_contacts(sms, t.mid_term, as_of), f"{store}/contact_history", run_id)
        write_batch(build_outbox(sms), f"{store}/outbox", run_id)
        return {"leads": rtb.count(), "sms_sent": sms.filter(F.col("sms_action") == "campaignkit_trigger").count()}
    finally:
        rtb.unpersist()
        sms.unpersist()
