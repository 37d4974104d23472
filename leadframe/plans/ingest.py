"""Ingest of raw requests: pings, postbacks, bidder answers and identity answers.

Each ingest is a projection over the raw table (parse, alias, normalise,
validate) plus one broadcast join to a small rule table, so it runs unchanged
on a static table or inside a streaming micro-batch.  Repeated deliveries are
copies of one row, so they are removed by key with ``dropDuplicates``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import (
    count_if,
    digits,
    is_rtb_id,
    normalize_phone,
    normalize_zip,
    ratio,
)
from leadframe.functions.payloads import form_pairs, form_value, is_json_object, with_json
from leadframe.operators.gates import line_type_pass, with_publisher_gate, with_vertical
from leadframe.operators.merge import new_rows
from leadframe.session import checkpoint_root
from leadframe.sources.store import TableStore, new_store
from leadframe.sources.tables import Tables

PING_FIELDS = ["phone", "CID", "zip", "zipcode", "publisher_id", "source", "subid", "campaign"]

INGESTED_PING_COLUMNS = [
    "request_id", "route", "phone", "zip", "zip_source", "publisher_id", "subid", "campaign",
    "received_at", "accepted", "reject_reason",
]


def phone_check(phone: Column) -> Column:
    """'phone_missing' for an absent or empty phone, 'phone_invalid' under ten digits, else NULL."""
    return F.when(phone.isNull() | (phone == ""), "phone_missing").when(
        F.length(digits(phone)) < 10, "phone_invalid"
    )


def parse_ping_requests(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw ping requests to typed fields, before validation (one row per input row); ``keep`` names further columns."""
    raw = with_json(raw, "body", PING_FIELDS)
    ok = F.col("_j_ok")
    rtb = F.col("route") == "rtb"
    f = {name: F.when(ok, F.col("_j")[name]) for name in PING_FIELDS}
    return raw.select(
        "request_id",
        "route",
        "received_at",
        *keep,
        ok.alias("_json_ok"),
        F.coalesce(f["phone"], f["CID"]).alias("_phone_raw"),
        F.coalesce(f["zip"], f["zipcode"]).alias("_zip_raw"),
        F.when(ok, F.coalesce(f["publisher_id"], f["source"], F.when(rtb, F.col("path_rtb_id")))).alias("publisher_id"),
        F.coalesce(f["subid"], f["source"]).alias("subid"),
        F.when(ok, F.coalesce(f["campaign"], F.when(rtb, F.col("path_rtb_id")))).alias("campaign"),
    )


def ingest_pings(raw: DataFrame, mappings: DataFrame, dedup: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, normalised and validated ping requests, accepted or with a reject reason.

    Checks in order: not a JSON object, disabled publisher, missing phone,
    invalid phone.  Accepted phones are the last ten digits; rejected rows keep
    the phone as sent.  ``keep`` names raw columns to carry along.
    """
    if dedup:
        raw = raw.dropDuplicates(["request_id"])
    p = with_publisher_gate(parse_ping_requests(raw, keep), mappings, out="_pub_ok")
    reason = (
        F.when(~F.col("_json_ok"), "invalid_json")
        .when(~F.col("_pub_ok"), "publisher_disabled")
        .otherwise(phone_check(F.col("_phone_raw")))
    )
    p = p.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    zip_ = normalize_zip(F.col("_zip_raw"))
    return p.select(
        "request_id",
        "route",
        F.when(accepted, normalize_phone(F.col("_phone_raw"))).otherwise(F.col("_phone_raw")).alias("phone"),
        zip_.alias("zip"),
        F.when(zip_.isNotNull(), F.lit("publisher")).alias("zip_source"),
        "publisher_id",
        "subid",
        "campaign",
        "received_at",
        accepted.alias("accepted"),
        "reject_reason",
        *keep,
    )


def as_ping_rows(accepted: DataFrame, *more: str | Column) -> DataFrame:
    """Ingested requests with body and remote_ip in the layout of the ping table, and ``more``; ids follow from the request."""
    return accepted.select(
        F.xxhash64(F.lit("ping"), "request_id").alias("id"), "phone", "zip", "zip_source", "publisher_id", "subid",
        "campaign", F.col("remote_ip").alias("ip"), F.lit(False).alias("is_duplicate"),
        F.col("body").alias("raw_payload"), F.col("received_at").alias("created_at"), *more)


def record_pings(store: TableStore, requests: DataFrame) -> DataFrame:
    """Ingest requests: accepted ones join the ping table, the others a quarantine with the reason.

    Requests that the store has already are not added again.  Returns all ingested rows.
    """
    checkpoint_root(store.spark)
    rows = ingest_pings(requests, store.read("publisher_rtb_mappings"), keep=("body", "remote_ip")).checkpoint()
    pings = as_ping_rows(rows.filter("accepted"))
    refused = rows.filter("not accepted").select("request_id", F.col("reject_reason").alias("reason"), "body", "received_at")
    # A stored request has its own time, so only pings of the batch's time range can be the same.
    first = rows.agg(F.min("received_at")).first()[0]
    stored = store.read("pings").filter(F.lit(False) if first is None else F.col("created_at") >= F.lit(first))
    store.commit(appended={
        "pings": new_rows(pings, stored, ["id"]),
        "ping_quarantine": new_rows(refused, store.read("ping_quarantine"), ["request_id"]) if store.exists("ping_quarantine") else refused,
    })
    return rows.select(*INGESTED_PING_COLUMNS)


def ingest_pings_job(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "ingest-pings")
    return record_pings(store, store.read("ping_bodies"))


def invalid_phone_rate(ingested: DataFrame) -> DataFrame:
    """Per ingested publisher: requests, requests rejected for the phone, and their share."""
    bad = F.col("reject_reason").isin("phone_missing", "phone_invalid")
    a = ingested.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("requests"), count_if(bad).alias("invalid_phone")
    )
    return a.withColumn("invalid_phone_rate", ratio("invalid_phone", "requests", 4))


def invalid_phone_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invalid_phone_rate(ingest_pings(t.ping_bodies, t.publisher_rtb_mappings))


# ------------------------------------------------------------------ identity
def parse_identity(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Identity answers to spine id, found flag, line type and a fail-open pass flag."""
    if dedup:
        raw = raw.dropDuplicates(["request_id"])
    a = raw.filter(F.col("identity_answer").isNotNull())
    schema = "spine_id string, domains struct<phone: struct<status: string, data: string>>, _corrupt_record string"
    j = F.from_json("identity_answer", schema, {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"})
    a = a.select("request_id", j.alias("_j"), "identity_answer")
    a = a.withColumn("_ok", is_json_object(F.col("identity_answer"), F.col("_j")))
    ok = F.col("_ok")
    found = ok & F.coalesce(F.col("_j.domains.phone.status") == "found", F.lit(False))
    data = F.col("_j.domains.phone.data")
    record = F.when(F.trim(data).startswith("["), F.get_json_object(data, "$[0]")).otherwise(data)
    lt = F.coalesce(
        F.get_json_object(record, "$.line_type"),
        F.get_json_object(record, "$.lineType"),
        F.get_json_object(record, "$.type"),
        F.lit(""),
    )
    line_type = F.when(found, F.lower(lt))
    return a.select(
        "request_id",
        F.when(ok, F.col("_j.spine_id")).alias("spine_id"),
        found.alias("found"),
        line_type.alias("line_type"),
        line_type_pass(line_type).alias("identity_pass"),
    )


def parse_identity_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_identity(Tables(spark, root).ping_bodies)


# ---------------------------------------------------------------- postbacks
POSTBACK_FIELDS = [
    "phone", "CID", "caller_id", "call_id", "callId", "campaign", "vertical", "zipcode", "zip",
    "call_duration", "duration", "bid_amount", "bidAmount",
]

POSTBACK_COLUMNS = [
    "postback_id", "phone", "call_id", "campaign", "vertical", "zip", "call_duration", "bid_amount",
    "received_at", "reject_reason",
]


def _nonzero(c: Column, type_: str) -> Column:
    v = c.try_cast(type_)
    return F.when(v != 0, v)


def parse_postbacks(raw: DataFrame) -> DataFrame:
    """Sale postbacks (JSON, form body or query string) to typed fields, before validation (one row per input row).

    ``_parsed`` is false for a JSON postback whose body is not a JSON object.
    """
    is_json = F.coalesce(F.col("content_type").contains("application/json"), F.lit(False))
    pairs = form_pairs(F.coalesce(F.col("body"), F.col("query_string")))
    p = with_json(raw, "body", POSTBACK_FIELDS).select(
        "postback_id", "received_at", is_json.alias("_is_json"), F.col("_j_ok").alias("_json_ok"), "_j",
        pairs.alias("_pairs"))

    def field(name: str) -> Column:
        return F.when(F.col("_is_json"), F.when(F.col("_json_ok"), F.col("_j")[name])).otherwise(
            form_value(F.col("_pairs"), name)
        )

    return p.select(
        "postback_id",
        "received_at",
        (~F.col("_is_json") | F.col("_json_ok")).alias("_parsed"),
        F.coalesce(field("phone"), field("CID"), field("caller_id")).alias("_phone_raw"),
        F.coalesce(field("call_id"), field("callId")).alias("call_id"),
        field("campaign").alias("campaign"),
        field("vertical").alias("vertical"),
        F.coalesce(field("zipcode"), field("zip")).alias("zip"),
        _nonzero(F.coalesce(field("call_duration"), field("duration")), "int").alias("call_duration"),
        _nonzero(F.coalesce(field("bid_amount"), field("bidAmount")), "decimal(10,4)").alias("bid_amount"),
    )


def ingest_postbacks(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Sale postbacks to typed, normalised rows with a reject reason."""
    if dedup:
        raw = raw.dropDuplicates(["postback_id"])
    p = parse_postbacks(raw).withColumn("reject_reason", phone_check(F.col("_phone_raw")))
    phone_out = F.when(F.col("reject_reason").isNull(), normalize_phone(F.col("_phone_raw"))).otherwise(
        F.col("_phone_raw")
    )
    return p.withColumn("phone", phone_out).select(*POSTBACK_COLUMNS)


def accepted_postbacks(raw: DataFrame) -> DataFrame:
    """Distinct postbacks that passed validation."""
    return ingest_postbacks(raw).filter(F.col("reject_reason").isNull())


def record_ingested_postbacks(store: TableStore) -> DataFrame:
    """Ingest the store's raw postbacks into the tables accepted_postbacks and postback_quarantine; returns all rows."""
    checkpoint_root(store.spark)
    rows = ingest_postbacks(store.read("postbacks")).checkpoint()
    parts = {"accepted_postbacks": rows.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
             "postback_quarantine": rows.filter(F.col("reject_reason").isNotNull())}
    store.commit(appended={name: new_rows(part, store.read(name), ["postback_id"]) if store.exists(name) else part for name, part in parts.items()})
    return rows


def ingest_postbacks_job(spark: SparkSession, root: str) -> DataFrame:
    return record_ingested_postbacks(new_store(spark, root, "ingest-postbacks"))


# -------------------------------------------------------------- bid answers
BID_FIELDS = [
    "bidAmount", "bid_amount", "price", "buyerId", "buyer_id", "phoneNumber", "phoneNumberNoPlus",
    "routingNumber", "routing_number",
]


def parse_bids(responses: DataFrame) -> DataFrame:
    """Stored bidder answers to amount, buyer, routing number and bid status.

    Text that is not a JSON object carries no fields, so it parses as no bid.
    """
    r = with_json(responses.filter(F.col("raw_response").isNotNull()), "raw_response", BID_FIELDS)
    r = r.select("id", "ping_id", F.col("_j_ok").alias("_ok"), "_j")

    def f(name: str) -> Column:
        return F.when(F.col("_ok"), F.col("_j")[name])

    def positive(name: str) -> Column:
        return F.coalesce(f(name).try_cast("double") > 0, F.lit(False))

    return r.select(
        "id",
        "ping_id",
        F.coalesce(f("bidAmount"), f("bid_amount")).try_cast("decimal(10,4)").alias("parsed_amount"),
        F.coalesce(f("buyerId"), f("buyer_id")).alias("parsed_buyer"),
        F.coalesce(f("phoneNumber"), f("phoneNumberNoPlus"), f("routingNumber"), f("routing_number")).alias(
            "parsed_routing"
        ),
        F.when(positive("bidAmount") | positive("bid_amount") | positive("price"), "bid")
        .otherwise("no_bid")
        .alias("parsed_status"),
    )


def parse_bids_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_bids(Tables(spark, root).bid_responses)


# ----------------------------------------------------------- stored pings
def replay_routes(pings: DataFrame) -> DataFrame:
    """Per stored ping: the replay route (rtb when the campaign is a route id) and the body to resend."""
    pings = with_json(pings, "raw_payload", ["phone"])
    original = F.col("_j_ok")
    rebuilt = F.to_json(
        F.struct("phone", "zip", "publisher_id", "subid", "campaign", "ip"), {"ignoreNullFields": "false"}
    )
    rtb = is_rtb_id(F.col("campaign"))
    return pings.select(
        "id",
        F.when(rtb, "rtb").otherwise("generic").alias("route"),
        F.when(rtb, F.col("campaign")).alias("rtb_id"),
        F.when(original, "original").otherwise("rebuilt").alias("body_source"),
        F.when(original, F.col("raw_payload")).otherwise(rebuilt).alias("replay_body"),
    )


def replay_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_routes(Tables(spark, root).pings)


def normalize_stored_pings(pings: DataFrame) -> DataFrame:
    """Stored pings whose phone is not ten digits or whose zip is neither NULL nor five digits."""
    bad_phone = ~F.coalesce(F.col("phone").rlike(r"^[0-9]{10}$"), F.lit(False))
    bad_zip = F.col("zip").isNotNull() & ~F.col("zip").rlike(r"^[0-9]{5}$")
    problem = F.when(bad_phone & bad_zip, "both").when(bad_phone, "phone").when(bad_zip, "zip")
    return pings.filter(bad_phone | bad_zip).select(
        "id",
        "phone",
        "zip",
        normalize_phone(F.col("phone")).alias("normal_phone"),
        normalize_zip(F.col("zip")).alias("normal_zip"),
        problem.alias("problem"),
    )


def normalize_stored_pings_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_stored_pings(Tables(spark, root).pings)


# ------------------------------------------------------------------ gates
def publisher_gate(pings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per stored ping: whether its publisher passes the route-mapping gate."""
    return with_publisher_gate(pings.select("id", "publisher_id"), mappings)


def publisher_gate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publisher_gate(t.pings, t.publisher_rtb_mappings)


def line_type_gate(pings: DataFrame) -> DataFrame:
    """Per stored ping: false for landline-like line types, true otherwise (fail-open)."""
    return pings.select("id", "line_type", line_type_pass(F.col("line_type")).alias("gate_pass"))


def line_type_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return line_type_gate(Tables(spark, root).pings)


def resolve_vertical(pings: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per stored ping: one of the four verticals, from the campaign's first enabled mapping."""
    return with_vertical(pings.select("id", "campaign"), mappings)


def resolve_vertical_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_vertical(t.pings, t.category_mappings)


# ------------------------------------------------------------- SMS requests
SMS_RECORD_FIELDS = ["phone", "CID", "campaign", "mts_id", "ping_id", "vertical"]


def ingest_sms_requests(raw: DataFrame) -> DataFrame:
    """SMS send requests: a body holding one record or ``{"records": [...]}``.

    ``raw`` has request_id and body.  Each record becomes a row with its
    position; phone = phone else CID (last ten digits); campaign is required;
    mts_id and ping_id that are not UUIDs become NULL.  A body that is not a
    JSON object gives one 'invalid_json' row.
    """
    from leadframe.functions.columns import is_uuid

    record = "struct<" + ", ".join(f"{f}: string" for f in SMS_RECORD_FIELDS) + ">"
    schema = f"records array<{record}>, " + ", ".join(f"{f} string" for f in SMS_RECORD_FIELDS) + \
        ", _corrupt_record string"
    parsed = raw.withColumn("_j", F.from_json("body", schema, {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}))
    parsed = parsed.withColumn("_ok", is_json_object(F.col("body"), F.col("_j")))
    one = F.array(F.struct(*[F.col(f"_j.{f}").alias(f) for f in SMS_RECORD_FIELDS]))
    arr = F.when(~F.col("_ok"), F.array(F.lit(None).cast(record))).when(
        F.col("_j.records").isNotNull(), F.col("_j.records")).otherwise(one)
    r = parsed.select("request_id", F.posexplode(arr).alias("pos", "rec"))
    phone_raw = F.coalesce(F.col("rec.phone"), F.col("rec.CID"))
    missing_campaign = F.col("rec.campaign").isNull() | (F.col("rec.campaign") == "")
    reason = F.when(F.col("rec").isNull(), "invalid_json").otherwise(
        F.coalesce(phone_check(phone_raw), F.when(missing_campaign, F.lit("campaign_missing"))))
    return r.select(
        "request_id",
        F.col("pos").alias("record_index"),
        F.when(reason.isNull(), normalize_phone(phone_raw)).otherwise(phone_raw).alias("phone"),
        F.col("rec.campaign").alias("campaign"),
        F.col("rec.vertical").alias("vertical"),
        F.when(is_uuid(F.col("rec.mts_id")), F.col("rec.mts_id")).alias("mts_id"),
        F.when(is_uuid(F.col("rec.ping_id")), F.col("rec.ping_id")).alias("ping_id"),
        reason.alias("reject_reason"),
    )
