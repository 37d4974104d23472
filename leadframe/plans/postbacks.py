"""Post-sale postbacks: link to pings and categories, run the re-enroll stages, record results.

Every lookup is a join of the postback batch against a table reduced to one
row per key first (latest ping per phone, latest ping per phone and campaign,
first category per campaign, active DNC entry per phone), so a phone that
has a large share of the pings still costs one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import as_of_ts, list_id_int, seconds_between
from leadframe.operators.asof import with_last_before
from leadframe.operators.filters import where_optional
from leadframe.operators.gates import line_type_pass
from leadframe.operators.joins import first_category
from leadframe.operators.latest import latest_by
from leadframe.operators.merge import merge, new_rows
from leadframe.operators.stages import Stage, run_stages, trace_stages
from leadframe.plans.ingest import accepted_postbacks, ingest_postbacks
from leadframe.plans.pages import page
from leadframe.session import checkpoint_root
from leadframe.settings import (
    DEFAULT_SMS_LIST,
    IN_LIST_STATES,
    REENROLL_MACRO,
    REENROLL_STAGES,
    STAGE_BLOCKED_LINE_TYPES,
)
from leadframe.sources.store import TableStore, new_store
from leadframe.sources.tables import Tables


def resolve_postback(postbacks: DataFrame, pings: DataFrame, mid_term: DataFrame, narrow: bool = False
                     ) -> DataFrame:
    """Each postback with the latest ping of its phone (same campaign when given) and its lead row.

    No time bound: a ping after the postback may be chosen.  With ``narrow``
    (a micro-batch of postbacks) pings are first cut to the batch's phones by
    a semi join, broadcast when the phone list is small, so a batch does not
    aggregate every stored ping.
    """
    if narrow:
        phones = (postbacks.select(F.col("phone").alias("_pb_phone"))
                        .filter(F.col("_pb_phone").isNotNull()).distinct())
        pings = pings.join(phones, F.col("phone") == F.col("_pb_phone"), "left_semi")
    vals = ["publisher_id", "line_type"]
    by_phone = latest_by(pings, ["phone"], ["created_at", "id"], vals, prefix="_a_").withColumnRenamed(
        "phone", "_a_phone"
    )
    by_pc = (
        latest_by(pings.filter(F.col("campaign").isNotNull()), ["phone", "campaign"], ["created_at", "id"], vals,
                  prefix="_b_")
        .withColumnRenamed("phone", "_b_phone")
        .withColumnRenamed("campaign", "_b_campaign")
    )
    pb = postbacks
    j = pb.join(by_phone, (F.col("campaign").isNull()) & (F.col("phone") == F.col("_a_phone")), "left").join(
        by_pc, (F.col("phone") == F.col("_b_phone")) & (F.col("campaign") == F.col("_b_campaign")), "left"
    )
    use_a = F.col("campaign").isNull()
    j = j.select(
        *pb.columns,
        F.when(use_a, F.col("_a_id")).otherwise(F.col("_b_id")).alias("ping_id"),
        F.when(use_a, F.col("_a_publisher_id")).otherwise(F.col("_b_publisher_id")).alias("ping_publisher_id"),
        F.when(use_a, F.col("_a_line_type")).otherwise(F.col("_b_line_type")).alias("ping_line_type"),
    )
    mts = mid_term.filter(F.col("ping_id").isNotNull()).groupBy(F.col("ping_id").alias("_m_ping")).agg(
        F.min("id").alias("mts_id")
    )
    return j.join(mts, F.col("ping_id") == F.col("_m_ping"), "left").drop("_m_ping")


def resolve_postback_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = resolve_postback(accepted_postbacks(t.postbacks), t.pings, t.mid_term)
    return r.select("postback_id", "phone", "ping_id", "mts_id", "ping_publisher_id")


def with_category(postbacks: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the campaign's first enabled category: cat_key, cat_list_id, cat_vertical."""
    fc = first_category(mappings).select(
        F.col("campaign").alias("_c_campaign"), F.col("category_key").alias("cat_key"),
        F.col("list_id").alias("cat_list_id"), F.col("vertical").alias("cat_vertical"))
    return postbacks.join(fc, F.col("campaign") == F.col("_c_campaign"), "left").drop("_c_campaign")


def resolve_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_category(accepted_postbacks(t.postbacks), t.category_mappings)
    return r.select("postback_id", "campaign", F.col("cat_key").alias("category_key"),
                    F.col("cat_list_id").alias("list_id"), F.col("cat_vertical").alias("vertical"))


def active_dnc(dnc: DataFrame, as_of: str | None = None) -> DataFrame:
    """DNC entries that have not expired (no expiry, or expiry strictly after now)."""
    return dnc.filter(F.col("expires_at").isNull() | (F.col("expires_at") > as_of_ts(as_of)))


def with_dnc(df: DataFrame, dnc: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add dnc_hit, dnc_source and dnc_reason for each row's phone."""
    a = active_dnc(dnc, as_of).groupBy(F.col("phone").alias("_d_phone")).agg(
        F.min(F.struct("source", "reason")).alias("_d")
    )
    j = df.join(a, F.col("phone") == F.col("_d_phone"), "left")
    return j.select(
        *df.columns,
        F.col("_d_phone").isNotNull().alias("dnc_hit"),
        F.col("_d.source").alias("dnc_source"),
        F.col("_d.reason").alias("dnc_reason"),
    )


def dnc_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = with_dnc(accepted_postbacks(t.postbacks).select("postback_id", "phone"), t.dnc_list)
    return r


def with_list_status(df: DataFrame, list_contacts: DataFrame, list_col: str = "cat_list_id") -> DataFrame:
    """Add already_in_list and existing_status for the row's (phone, target list)."""
    lc = list_contacts.filter(F.col("enroll_status").isin(*IN_LIST_STATES)).select(
        F.col("phone").alias("_l_phone"), F.col("list_id").alias("_l_list"), F.col("enroll_status").alias("_l_st")
    )
    j = df.join(lc, (F.col("phone") == F.col("_l_phone")) & (F.col(list_col) == F.col("_l_list")), "left")
    return j.select(*df.columns, F.col("_l_phone").isNotNull().alias("already_in_list"),
                    F.col("_l_st").alias("existing_status"))


def duplicate_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pb = with_category(accepted_postbacks(t.postbacks), t.category_mappings)
    r = with_list_status(pb, t.list_contacts)
    return r.select("postback_id", "phone", F.col("cat_list_id").alias("list_id"), "already_in_list",
                    "existing_status")


def defined_stages() -> list[Stage]:
    """The stages of the post-sale re-enroll run, as checks of the evidence columns."""
    return [
        Stage("postback_received", F.lit(False)),
        Stage("dnc_check", F.col("dnc_hit"), F.concat_ws(": ", F.lit("do-not-contact entry"), "dnc_source", "dnc_reason")),
        Stage("phone_type_check", ~line_type_pass(F.col("ping_line_type"), STAGE_BLOCKED_LINE_TYPES),
              F.concat(F.lit("line type "), F.lower("ping_line_type"))),
        Stage("duplicate_in_list_check", F.col("already_in_list"),
              F.concat(F.lit("already "), F.col("existing_status"), F.lit(" in list "), F.col("cat_list_id"))),
        Stage("list_enroll", F.lit(False)),
    ]


def reenroll_stages(context: DataFrame, enabled: dict | None = None,
                    default_list: int = DEFAULT_SMS_LIST) -> DataFrame:
    """Run the post-sale re-enroll stages over postbacks that carry their evidence columns."""
    stages = sorted(defined_stages(), key=lambda stage: REENROLL_STAGES.index(stage.key))
    out = run_stages(context, stages, enabled, success_stage="list_enroll")
    return out.withColumn(
        "enroll_list_id",
        F.when(F.col("final_action") == "enrolled", list_id_int(F.col("cat_list_id"), default_list)),
    )


def postback_context(raw_postbacks: DataFrame, pings: DataFrame, mid_term: DataFrame, dnc: DataFrame,
                     mappings: DataFrame, list_contacts: DataFrame, as_of: str | None = None,
                     narrow: bool = False, parsed: DataFrame | None = None) -> DataFrame:
    """Accepted postbacks with ping, lead, category, DNC and list evidence.

    ``parsed`` (the output of ``ingest_postbacks``) can be passed when the
    caller has parsed the batch already, so bodies are not parsed twice.
    """
    if parsed is not None:
        pb = parsed.filter(F.col("reject_reason").isNull())
    else:
        pb = accepted_postbacks(raw_postbacks)
    ctx = resolve_postback(pb, pings, mid_term, narrow)
    ctx = with_category(ctx, mappings)
    ctx = with_dnc(ctx, dnc, as_of)
    return with_list_status(ctx, list_contacts)


def record_postbacks(store: TableStore, as_of: str | None = None) -> DataFrame:
    """The whole postback job over the store's raw postbacks, with everything it records in one commit.

    Written: a quarantine of rejected postbacks; the postback log with stage traces; a
    call outcome per postback; enrolled phones in the list contacts, and a message for
    each enrollment; outcome events.  Postbacks that are in the log or the quarantine
    already are skipped.  Returns the staged postbacks.
    """
    checkpoint_root(store.spark)
    raw = store.read("postbacks")
    for name in filter(store.exists, ("postback_log", "postback_quarantine")):
        raw = new_rows(raw, store.read(name), ["postback_id"])
    parsed = ingest_postbacks(raw).checkpoint()
    pings, leads, contacts, outcomes = (store.read(name) for name in ("pings", "mid_term", "list_contacts", "outcome_events"))
    context = postback_context(raw, pings, leads, store.read("dnc_list"), store.read("category_mappings"), contacts, as_of, parsed=parsed)
    staged = reenroll_stages(context).checkpoint()
    calls = call_outcomes(parsed.filter(F.col("reject_reason").isNull()), pings, leads)
    delta = missing_outcomes(store.read("sequence_triggers"), parsed, outcomes)
    store.commit(
        appended={
            "postback_quarantine": parsed.filter(F.col("reject_reason").isNotNull()),
            "postback_log": postback_log(staged, with_trace=True),
            "messages": enrollment_messages(staged),
            "outcome_events": call_events(new_calls(calls, outcomes)).unionByName(outcome_events(delta), allowMissingColumns=True),
        },
        replaced={"list_contacts": enroll_contacts(staged, contacts)},
    )
    return staged


def run_reenroll_stages_job(spark: SparkSession, root: str) -> DataFrame:
    """The stages' decisions, as recorded by the whole postback job."""
    staged = record_postbacks(new_store(spark, root, "reenroll"))
    return staged.select("postback_id", "phone", "final_action", "stages_run", "enroll_list_id")


def postback_traces(context: DataFrame, stage_table: DataFrame) -> DataFrame:
    """Each postback's way through the stages of ``stage_table`` (step_order, stage_key, enabled), one row per stage."""
    return trace_stages(context, defined_stages(), stage_table, success_stage="list_enroll").select(
        "postback_id", "step_order", "stage_key", "result", "reason", "final_action")


POSTBACK_LOG_COLUMNS = [
    "postback_id", "phone", "ping_id", "mts_id", "campaign", "vertical", "publisher_id", "call_id",
    "bid_amount", "call_duration", "final_action", "macro_key", "received_at",
]


def postback_log(staged: DataFrame, macro: str = REENROLL_MACRO, with_trace: bool = False) -> DataFrame:
    """Postback log rows from staged postbacks (optionally with the stage trace)."""
    cols = [
        "postback_id", "phone", "ping_id", "mts_id", "campaign",
        F.coalesce("cat_vertical", "vertical").alias("vertical"),
        F.col("ping_publisher_id").alias("publisher_id"),
        "call_id", "bid_amount", "call_duration", "final_action", F.lit(macro).alias("macro_key"), "received_at",
    ]
    if with_trace:
        cols += ["stages_run", "enroll_list_id"]
    return staged.select(*cols)


def process_postbacks(raw_postbacks: DataFrame, pings: DataFrame, mid_term: DataFrame, dnc: DataFrame,
                      mappings: DataFrame, list_contacts: DataFrame, as_of: str | None = None) -> DataFrame:
    """The postback log: one row per distinct accepted postback with its final action."""
    ctx = postback_context(raw_postbacks, pings, mid_term, dnc, mappings, list_contacts, as_of)
    return postback_log(reenroll_stages(ctx))


def process_postbacks_job(spark: SparkSession, root: str) -> DataFrame:
    """The postback log that the whole job writes."""
    return postback_log(record_postbacks(new_store(spark, root, "postbacks")))


def page_postbacks(log: DataFrame, final_action: str | None = None, phone: str | None = None, campaign: str | None = None,
                   limit: int = 100, offset: int = 0) -> DataFrame:
    """Rows of the postback log, newest first."""
    found = where_optional(log, {"final_action": final_action, "phone": phone, "campaign": campaign})
    return page(found, [F.desc("received_at"), F.desc("postback_id")], limit, offset)


def page_postbacks_job(spark: SparkSession, root: str, final_action: str | None = "rejected_dnc_check",
                       phone: str | None = None, campaign: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    t = Tables(spark, root)
    log = process_postbacks(t.postbacks, t.pings, t.mid_term, t.dnc_list, t.category_mappings, t.list_contacts)
    return page_postbacks(log, final_action, phone, campaign, limit, offset).select("postback_id", "phone", "campaign", "final_action", "received_at")


# ------------------------------------------------------------- call outcomes
CALL_OUTCOME_COLUMNS = [
    "postback_id", "phone", "ping_id", "mts_id", "campaign", "vertical", "call_id", "channel", "outcome_type",
    "outcome_value", "duration_sec", "source", "occurred_at",
]


def call_outcomes(postbacks: DataFrame, pings: DataFrame, mid_term: DataFrame) -> DataFrame:
    """A call_connected outcome per accepted postback, whatever the stages decide later.

    Campaign and vertical come from the postback, else from the lead that it is linked to.
    """
    leads = mid_term.select(F.col("id").alias("_lead"), F.col("campaign").alias("_campaign"), F.col("vertical").alias("_vertical"))
    linked = resolve_postback(postbacks, pings, mid_term).join(leads, F.col("mts_id") == F.col("_lead"), "left")
    return linked.select(
        "postback_id", "phone", "ping_id", "mts_id",
        F.coalesce("campaign", "_campaign").alias("campaign"), F.coalesce("vertical", "_vertical").alias("vertical"),
        "call_id", F.lit("call").alias("channel"), F.lit("call_connected").alias("outcome_type"),
        F.col("bid_amount").alias("outcome_value"), F.col("call_duration").alias("duration_sec"),
        F.lit("ringba").alias("source"), F.col("received_at").alias("occurred_at"))


def new_calls(postbacks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Postbacks without a call outcome in the outcome table."""
    return new_rows(postbacks, outcomes.filter(F.col("outcome_type") == "call_connected"), ["postback_id"])


def call_events(calls: DataFrame) -> DataFrame:
    """Call outcomes in the layout of the outcome table."""
    return calls.drop("mts_id", "call_id").withColumn("id", F.xxhash64("outcome_type", "postback_id"))


def record_call_outcomes(store: TableStore) -> DataFrame:
    """Append the call outcomes of postbacks that have none yet to the outcome table; returns them."""
    checkpoint_root(store.spark)
    fresh = new_calls(accepted_postbacks(store.read("postbacks")), store.read("outcome_events"))
    found = call_outcomes(fresh, store.read("pings"), store.read("mid_term")).select(*CALL_OUTCOME_COLUMNS).checkpoint()
    store.commit(appended={"outcome_events": call_events(found)})
    return found


def call_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return record_call_outcomes(new_store(spark, root, "call-outcomes"))


# --------------------------------------------------------------------- wins
def apply_wins(responses: DataFrame, linked: DataFrame) -> DataFrame:
    """``responses`` with ``won`` set where a sale (``linked``: postbacks with ping_id) is linked to their ping, and ``newly_won``.

    A response without a bid can't have won.
    """
    sold = linked.filter(F.col("ping_id").isNotNull()).select(F.col("ping_id").alias("_sold")).distinct()
    j = responses.join(sold, F.col("ping_id") == F.col("_sold"), "left")
    sale = F.col("_sold").isNotNull() & F.col("bid_amount").isNotNull()
    newly = sale & ~F.coalesce("won", F.lit(False))
    return j.select(*(F.when(sale, True).otherwise(F.col(c)).alias(c) if c == "won" else c for c in responses.columns), newly.alias("newly_won"))


def record_wins(store: TableStore) -> DataFrame:
    """Mark the responses that led to a sale in the response table; returns every response with ``newly_won``."""
    checkpoint_root(store.spark)
    linked = resolve_postback(accepted_postbacks(store.read("postbacks")), store.read("pings"), store.read("mid_term"))
    marked = apply_wins(store.read("bid_responses"), linked).checkpoint()
    store.commit(replaced={"bid_responses": marked.drop("newly_won")})
    return marked


def apply_wins_job(spark: SparkSession, root: str) -> DataFrame:
    return record_wins(new_store(spark, root, "wins")).select("id", "ping_id", "won", "newly_won")


# -------------------------------------------------------------------- credit
def credit_sales(sales: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each sale with the last contact made to its phone up to then, and the number of contacts before it."""
    j = with_last_before(sales.select("postback_id", "phone", "received_at", "bid_amount"), contacts, "phone",
                         "received_at", "contacted_at", ["id"], ["contact_type", "campaign"])
    return j.select(
        "postback_id",
        "phone",
        F.col("bid_amount").alias("sale_amount"),
        F.col("n_before").alias("contacts_before"),
        F.col("last.id").alias("contact_id"),
        F.col("last.contact_type").alias("contact_type"),
        F.col("last.campaign").alias("contact_campaign"),
        (seconds_between("received_at", "last.contacted_at") / 3600).alias("hours_since"),
    )


def credit_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit_sales(accepted_postbacks(t.postbacks), t.contact_history)


# ----------------------------------------------------------------- enrolment
def enroll_contacts(staged: DataFrame, list_contacts: DataFrame) -> DataFrame:
    """Upsert enrolled (phone, list) keys into the list contacts; idempotent.

    Several postbacks of one key count once: the latest received, then the
    greatest postback id.
    """
    src = staged.filter(F.col("final_action") == "enrolled").select(
        "phone", F.col("enroll_list_id").cast("string").alias("list_id"), "received_at", "postback_id"
    )
    src = latest_by(src, ["phone", "list_id"], ["received_at", "postback_id"], [])
    src = src.select("phone", "list_id", F.lit("enrolled").alias("enroll_status"),
                     F.col("received_at").alias("enrolled_at"))
    return merge(
        list_contacts,
        src,
        ["phone", "list_id"],
        null_safe=False,
        insert_values={
            "message_count": F.lit(0),
            "response_count": F.lit(0),
            "id": F.xxhash64(F.lit("list-contact"), F.col("s.phone"), F.col("s.list_id")),
            "created_at": F.col("s.enrolled_at"),
            "updated_at": F.col("s.enrolled_at"),
        },
    )


def enroll_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    """The list contact table after the whole postback job."""
    store = new_store(spark, root, "enroll")
    record_postbacks(store)
    return store.read("list_contacts").select("phone", "list_id", "enroll_status", "enrolled_at", "message_count")


# ------------------------------------------------------------- outcome delta
OUTCOME_COLUMNS = [
    "source", "source_key", "channel", "outcome_type", "phone", "ping_id", "vertical", "campaign",
    "occurred_at", "outcome_value",
]


def outcome_candidates(triggers: DataFrame, postbacks: DataFrame) -> DataFrame:
    """Outcome events from campaign SMS triggers and accepted postbacks."""
    t = triggers.filter(F.col("action") == "campaignkit_trigger").select(
        F.lit("trigger").alias("source"),
        F.col("id").cast("string").alias("source_key"),
        F.lit("sms").alias("channel"),
        F.lit("sms_sent").alias("outcome_type"),
        "phone",
        "ping_id",
        "vertical",
        "campaign",
        F.col("triggered_at").alias("occurred_at"),
        F.lit(None).cast("decimal(10,4)").alias("outcome_value"),
    )
    p = postbacks.filter(F.col("reject_reason").isNull()).select(
        F.lit("postback").alias("source"),
        F.col("postback_id").cast("string").alias("source_key"),
        F.lit("rtb").alias("channel"),
        F.lit("postback").alias("outcome_type"),
        "phone",
        F.lit(None).cast("long").alias("ping_id"),
        "vertical",
        "campaign",
        F.col("received_at").alias("occurred_at"),
        F.col("bid_amount").alias("outcome_value"),
    )
    return t.unionByName(p)


def outcome_delta(triggers: DataFrame, postbacks: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Candidates whose (source, source_key) is not in the outcome table yet."""
    cand = outcome_candidates(triggers, postbacks)
    if outcomes is None:
        return cand
    return new_rows(cand, outcomes, ["source", "source_key"])


def outcome_delta_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outcome_delta(t.sequence_triggers, ingest_postbacks(t.postbacks), None)


def missing_outcomes(triggers: DataFrame, postbacks: DataFrame, events: DataFrame) -> DataFrame:
    """Candidates that a table of outcome events lacks; a row of it names its trigger or postback by source and id."""
    key = F.when(F.col("source") == "trigger", F.col("trigger_id")).when(F.col("source") == "postback", F.col("postback_id"))
    loaded = events.select("source", key.cast("string").alias("source_key")).filter(F.col("source_key").isNotNull())
    return outcome_delta(triggers, postbacks, loaded)


def outcome_events(delta: DataFrame) -> DataFrame:
    """Outcome candidates in the layout of the outcome table."""
    key = F.col("source_key").cast("long")
    return delta.select(
        F.xxhash64("source", "source_key").alias("id"), "phone", "ping_id", "vertical", "campaign", "channel", "outcome_type",
        "outcome_value", "source", F.when(F.col("source") == "trigger", key).alias("trigger_id"),
        F.when(F.col("source") == "postback", key).alias("postback_id"), "occurred_at")


def record_missing_outcomes(store: TableStore) -> DataFrame:
    """Append the outcome events that the outcome table lacks, however old they are; returns them."""
    checkpoint_root(store.spark)
    delta = missing_outcomes(store.read("sequence_triggers"), ingest_postbacks(store.read("postbacks")), store.read("outcome_events")).checkpoint()
    store.commit(appended={"outcome_events": outcome_events(delta)})
    return delta


def outcome_delta_existing_job(spark: SparkSession, root: str) -> DataFrame:
    return record_missing_outcomes(new_store(spark, root, "outcomes"))


# ----------------------------------------------------------------- recording
def enrollment_messages(staged: DataFrame) -> DataFrame:
    """One outbound message row per postback that enrolls its phone, ids derived from the postback."""
    e = staged.filter(F.col("final_action") == "enrolled")
    return e.select(
        F.xxhash64(F.lit("enroll-message"), "postback_id").alias("id"),
        F.lit(None).cast("string").alias("contact_ref"),
        F.col("postback_id").cast("string").alias("message_ref"),
        "phone",
        F.col("enroll_list_id").cast("string").alias("list_id"),
        "campaign",
        F.coalesce("cat_vertical", "vertical").alias("vertical"),
        F.lit("sms").alias("channel"),
        F.lit("outbound").alias("direction"),
        F.lit("sent").alias("status"),
        F.col("received_at").alias("sent_at"),
        F.col("received_at").alias("created_at"),
    )


def messages_from_enrollments_job(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the whole postback job appends."""
    messages = enrollment_messages(record_postbacks(new_store(spark, root, "enrollment-messages")))
    return messages.select(F.col("message_ref").cast("long").alias("postback_id"), "phone", "list_id", "channel", "direction", "status", "sent_at")


def run_postbacks(spark: SparkSession, root: str, store: str, as_of: str | None = None,
                  run_id: str = "0") -> dict:
    """The whole postback job, recorded: quarantine, postback log with stage traces, enrolled
    contacts upserted (new list-contact version), one message per enrollment, new outcome events.

    Postbacks logged or quarantined by another run are skipped, rerunning a
    run id replaces its own rows, and the outcome append skips events already
    loaded, so a rerun changes nothing.
    """
    from leadframe.sources.sinks import VersionedTable, path_exists, read_batches, write_batch

    t = Tables(spark, root)
    raw = t.postbacks
    for seen in (f"{store}/postback_log", f"{store}/quarantine"):
        if path_exists(spark, seen):
            done = read_batches(spark, seen).filter(F.col("batch") != run_id).select("postback_id").distinct()
            raw = raw.join(done, "postback_id", "left_anti")
    parsed = ingest_postbacks(raw).persist()
    try:
        write_batch(parsed.filter(F.col("reject_reason").isNotNull()), f"{store}/quarantine", run_id)
        ctx = postback_context(raw, t.pings, t.mid_term, t.dnc_list, t.category_mappings, t.list_contacts, as_of)
        staged = reenroll_stages(ctx).persist()
        write_batch(postback_log(staged, with_trace=True), f"{store}/postback_log", run_id)
        contacts = VersionedTable(spark, f"{store}/list_contacts")
        current = contacts.read() if contacts.exists() else t.list_contacts
        contacts.commit(enroll_contacts(staged, current))
        write_batch(enrollment_messages(staged), f"{store}/messages", run_id)
        loaded = None
        if path_exists(spark, f"{store}/outcome_events"):
            loaded = read_batches(spark, f"{store}/outcome_events").filter(F.col("batch") != run_id)
        delta = outcome_delta(t.sequence_triggers, parsed, loaded)
        write_batch(delta, f"{store}/outcome_events", run_id)
        tally = staged.groupBy("final_action").count().collect()
        staged.unpersist()
        return {r["final_action"]: r["count"] for r in tally}
    finally:
        parsed.unpersist()
