"""Admin table operations: DNC inserts and removals, mapping sync, partial updates,
call forwarding, call routing, zip enrichment and rollup upserts.

Each operation takes the current table and a request DataFrame and returns
the new table (or the request's outcome); writing that result as a new table
version (:class:`leadframe.sources.sinks.VersionedTable`) makes the change
atomic.  All of them are joins on the table key; nothing is looped over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import count_if, is_blank, normalize_phone, normalize_zip
from leadframe.operators.latest import latest_by
from leadframe.operators.merge import merge, patch
from leadframe.session import checkpoint_root
from leadframe.sources.store import TableStore, new_store


# ------------------------------------------------------------------- DNC
def dnc_add(dnc: DataFrame, requests: DataFrame, source: str = "manual") -> tuple[DataFrame, DataFrame]:
    """Insert requested phones into the DNC list.

    ``requests`` has a ``requested`` phone text.  Returns (outcome per distinct
    requested text, new DNC rows to append).  Invalid phones are skipped;
    phones already listed are left unchanged.
    """
    req = requests.select("requested").distinct().withColumn("phone", normalize_phone(F.col("requested")))
    listed = dnc.select(F.col("phone").alias("_listed")).distinct()
    j = req.join(listed, F.col("phone") == F.col("_listed"), "left")
    outcome = (
        F.when(F.col("phone").isNull(), "skipped_invalid")
        .when(F.col("_listed").isNotNull(), "exists")
        .otherwise("inserted")
    )
    result = j.select("requested", "phone", outcome.alias("outcome"))
    fresh = result.filter(F.col("outcome") == "inserted").select("phone").distinct()
    rows = fresh.select(
        F.xxhash64(F.lit("dnc"), "phone").alias("id"),
        "phone",
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("reason"),
        F.current_timestamp().alias("added_at"),
        F.lit(None).cast("timestamp").alias("expires_at"),
        F.lit(None).cast("string").alias("added_by"),
    )
    return result, rows


def record_dnc_add(store: TableStore, requests: DataFrame) -> DataFrame:
    """Append the requested phones that are not listed yet to the do-not-contact list; returns the outcome per request."""
    checkpoint_root(store.spark)
    outcome, rows = dnc_add(store.read("dnc_list"), requests)
    outcome = outcome.checkpoint()
    store.commit(appended={"dnc_list": rows})
    return outcome


def record_dnc_remove(store: TableStore, phones: DataFrame) -> DataFrame:
    """Write the do-not-contact list without ``phones``; returns it."""
    return store.commit(replaced={"dnc_list": dnc_remove(store.read("dnc_list"), phones)})["dnc_list"]


def dnc_remove(dnc: DataFrame, phones: DataFrame) -> DataFrame:
    """The DNC list without rows whose phone equals one of ``phones.phone`` exactly."""
    keys = phones.select("phone").filter(F.col("phone").isNotNull()).distinct()
    return dnc.join(keys, "phone", "left_anti")


def opted_out_phones(list_contacts: DataFrame, messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Normalised phones that opted out, by list state, message state, reported outcome or a 'stop' answer."""
    stopped = F.col("response_body").rlike(r"(?i)\A\s*stop\s*\z")
    sources = [
        list_contacts.filter(F.col("enroll_status") == "opted_out"),
        messages.filter((F.col("status") == "opted_out") | stopped),
        outcomes.filter(F.col("outcome_type") == "opted_out"),
    ]
    phones = reduce(DataFrame.unionByName, [s.select(normalize_phone("phone").alias("phone")) for s in sources])
    return phones.filter(F.col("phone").isNotNull()).distinct()


def block_for_good(dnc: DataFrame, phones: DataFrame) -> DataFrame:
    """phone, outcome: what a permanent do-not-contact entry for each of the distinct ``phones`` takes.

    'inserted' without an entry, 'unchanged' when one never expires, else 'made_permanent'.
    """
    listed = dnc.groupBy("phone").agg(F.max(F.col("expires_at").isNull()).alias("_for_good"))
    outcome = F.when(F.col("_for_good"), "unchanged").when(~F.col("_for_good"), "made_permanent").otherwise("inserted")
    return phones.join(listed, "phone", "left").select("phone", outcome.alias("outcome"))


def opt_outs_to_dnc(store: TableStore, now: Column | None = None) -> DataFrame:
    """Give every phone that opted out a do-not-contact entry that never expires; returns phone and outcome.

    Entries that would expire lose their expiry, whether it is past or not; all
    else in the list stays.  A second run leaves everything unchanged.
    """
    checkpoint_root(store.spark)
    dnc = store.read("dnc_list")
    phones = opted_out_phones(store.read("list_contacts"), store.read("messages"), store.read("outcome_events"))
    result = block_for_good(dnc, phones).checkpoint()
    lifted = result.filter(F.col("outcome") == "made_permanent").select("phone", F.lit(True).alias("_lift"))
    kept = dnc.join(lifted, "phone", "left").withColumn("expires_at", F.when(F.col("_lift").isNull(), F.col("expires_at")))
    fresh = result.filter(F.col("outcome") == "inserted").select(
        F.xxhash64(F.lit("dnc"), "phone").alias("id"), "phone", F.lit("opt_out").alias("source"),
        (F.current_timestamp() if now is None else now).alias("added_at"))
    store.commit(replaced={"dnc_list": kept.select(*dnc.columns).unionByName(fresh, allowMissingColumns=True)})
    return result


def opt_outs_to_dnc_job(spark: SparkSession, root: str) -> DataFrame:
    return opt_outs_to_dnc(new_store(spark, root, "opt-outs"))


# --------------------------------------------------------------- mappings
CATEGORY_KEY = ["campaign", "category_key"]
CATEGORY_FIELDS = [*CATEGORY_KEY, "vertical", "category_name"]


def sync_categories(store: TableStore, incoming: DataFrame, order: str, now: Column | None = None) -> DataFrame:
    """Upsert category mappings by campaign and category_key; returns the whole resulting table.

    An entry without one of :data:`CATEGORY_FIELDS` is rejected and goes to the table
    rejected_categories.  Of entries with one key, that with the greatest ``order``
    counts.  It changes every mapping row of its key, or is inserted once.  A
    missing list_id means none, a missing enabled means true.
    """
    now = F.current_timestamp() if now is None else now
    types = {c: "string" for c in [*CATEGORY_FIELDS, "list_id"]} | {"enabled": "boolean"}
    entries = incoming.select(order, *((F.col(c) if c in incoming.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()))
    lacking = F.concat_ws(", ", *(F.when(is_blank(c), F.lit(c)) for c in CATEGORY_FIELDS))
    entries = entries.withColumn("lacking", lacking)
    chosen = latest_by(entries.filter(F.col("lacking") == ""), CATEGORY_KEY, [order], ["vertical", "category_name", "list_id", "enabled"])
    source = chosen.drop(order).withColumn("enabled", F.coalesce("enabled", F.lit(True))).withColumn("updated_at", now)
    new_id = F.xxhash64(F.lit("category"), *(F.col(f"s.{c}") for c in CATEGORY_KEY))
    merged = merge(store.read("category_mappings"), source, CATEGORY_KEY, null_safe=False, insert_values={"id": new_id, "created_at": now})
    return store.commit(
        replaced={"category_mappings": merged},
        appended={"rejected_categories": entries.filter(F.col("lacking") != "").drop(order).withColumn("rejected_at", now)},
    )["category_mappings"]


def sync_mappings(target: DataFrame, incoming: DataFrame, synced_at=None) -> DataFrame:
    """Upsert incoming route mappings by rtb_id.

    Entries without publisher_id or rtb_id are skipped; ``campaign`` falls
    back to ``campaign_name``; a missing ``enabled`` means true.  Matched rows
    take the incoming publisher, campaign and enabled flag and a new
    synced_at; unmatched entries are inserted.
    """
    cols = set(incoming.columns)

    def opt(c: str, t: str):
        return F.col(c) if c in cols else F.lit(None).cast(t)

    now = synced_at if synced_at is not None else F.current_timestamp()
    src = incoming.filter(F.col("publisher_id").isNotNull() & F.col("rtb_id").isNotNull()).select(
        "rtb_id",
        "publisher_id",
        F.coalesce(opt("campaign", "string"), opt("campaign_name", "string")).alias("campaign"),
        F.coalesce(opt("enabled", "boolean"), F.lit(True)).alias("enabled"),
        now.alias("synced_at"),
    ).dropDuplicates(["rtb_id"])
    return merge(target, src, ["rtb_id"], null_safe=False, insert_values={"created_at": now})


def record_mapping_sync(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Write the route mappings with the incoming ones upserted; returns them."""
    name = "publisher_rtb_mappings"
    return store.commit(replaced={name: sync_mappings(store.read(name), incoming)})[name]


def patch_rows(target: DataFrame, patches: DataFrame, keys: list[str]) -> DataFrame:
    """Set only the supplied (non-NULL) fields of each patched row; see :func:`leadframe.operators.merge.patch`."""
    return patch(target, patches, keys)


# ------------------------------------------------------------------ calls
def apply_call_forwards(responses: DataFrame, pings: DataFrame, calls: DataFrame) -> DataFrame:
    """Mark the bid response of each forwarded call (found by ping id and publisher) as forwarded.

    ``calls`` has ping_id, publisher_id, forwarded_at.  The response marked is
    the ping's latest one (greatest created_at, then id).  A call whose ping id
    and publisher do not match a ping changes nothing.  Returns the response table.
    """
    p = pings.select(F.col("id").alias("_pid"), F.col("publisher_id").alias("_ppub"))
    matched = calls.join(p, (F.col("ping_id") == F.col("_pid")) & (F.col("publisher_id") == F.col("_ppub")), "inner")
    per_ping = matched.groupBy(F.col("ping_id").alias("_cping")).agg(F.max("forwarded_at").alias("call_forwarded_at"))
    target = latest_by(responses, ["ping_id"], ["created_at", "id"], [])
    marks = target.join(per_ping, F.col("ping_id") == F.col("_cping")).select(
        "id", F.lit(True).alias("call_forwarded"), "call_forwarded_at")
    return merge(responses, marks, ["id"], insert=False, null_safe=False)


def route_calls(calls: DataFrame, pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer call-routing requests with their ping (by id and publisher) and its routing number.

    The response used is the ping's latest response carrying a routing number.
    Requests matching no ping get NULL ping columns.
    """
    p = pings.select(F.col("id").alias("_pid"), F.col("publisher_id").alias("_ppub"), F.col("phone").alias("ping_phone"),
                     F.col("campaign").alias("ping_campaign"))
    r = latest_by(responses.filter(F.col("routing_number").isNotNull()), ["ping_id"], ["created_at", "id"],
                  ["routing_number", "bid_amount", "buyer_id"], prefix="_r_").withColumnRenamed("ping_id", "_rping")
    # Responses meet the pings first: calls without a ping would all have the same NULL key.
    answered = p.join(r, F.col("_pid") == F.col("_rping"), "left")
    j = calls.join(answered, (F.col("ping_id") == F.col("_pid")) & (F.col("publisher_id") == F.col("_ppub")), "left")
    return j.select(
        "call_id", "ping_id", "publisher_id", F.col("_pid").isNotNull().alias("ping_found"), "ping_phone",
        "ping_campaign", F.col("_r_id").alias("response_id"), F.col("_r_routing_number").alias("routing_number"),
        F.col("_r_bid_amount").alias("bid_amount"), F.col("_r_buyer_id").alias("buyer_id"),
    )


# ------------------------------------------------------------------- zips
def enrich_zip(pings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fill missing ping zips from successful IP lookups (five digits), setting zip_source 'ip'.

    ``lookups`` has ip, status, zip; only status 'success' answers count, and
    an answer with fewer than five digits fills nothing.
    """
    ok = lookups.filter(F.col("status") == "success").select(
        F.col("ip").alias("_ip"), normalize_zip(F.col("zip")).alias("_ipzip")
    ).filter(F.col("_ipzip").isNotNull())
    ok = ok.groupBy("_ip").agg(F.min("_ipzip").alias("_ipzip"))
    j = pings.join(ok, (F.col("zip").isNull()) & (F.col("ip") == F.col("_ip")), "left")
    filled = F.col("zip").isNull() & F.col("_ipzip").isNotNull()
    cols = []
    for c in pings.columns:
        if c == "zip":
            cols.append(F.when(filled, F.col("_ipzip")).otherwise(F.col("zip")).alias("zip"))
        elif c == "zip_source":
            cols.append(F.when(filled, F.lit("ip")).otherwise(F.col("zip_source")).alias("zip_source"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


# ----------------------------------------------------------------- merges
DAILY_KEY = ["stat_date", "vertical", "campaign", "publisher_id"]


def merge_daily_stats(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert a daily stats result on the null-safe key; target-only keys stay."""
    return merge(target, source, DAILY_KEY, null_safe=True)


def merge_profiles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert phone profiles by phone, keeping the old zip when the new one is NULL."""
    return merge(target, source, ["phone"], update={"zip": lambda t, s: F.coalesce(s("zip"), t("zip"))},
                 null_safe=False)


def record_daily_stats(store: TableStore, fresh: DataFrame) -> DataFrame:
    """Write the table daily_stats with ``fresh`` rows upserted; returns it."""
    return store.commit(replaced={"daily_stats": merge_daily_stats(store.read("daily_stats"), fresh)})["daily_stats"]


def record_profiles(store: TableStore, fresh: DataFrame) -> DataFrame:
    """Write the table phone_profile with ``fresh`` rows upserted; returns it."""
    return store.commit(replaced={"phone_profile": merge_profiles(store.read("phone_profile"), fresh)})["phone_profile"]


# ---------------------------------------------------------- list contacts
def sync_list_contacts(list_contacts: DataFrame, messages: DataFrame, now: Column | None = None) -> DataFrame:
    """List contacts with counts, last message and opt-out taken from their messages (same phone and list).

    Contacts without messages stay as they are.  ``updated_at`` is set to ``now`` on rows that change.
    """
    outbound, opted_out = F.col("direction") == "outbound", F.col("status") == "opted_out"
    summed = messages.groupBy(F.col("phone").alias("_phone"), F.col("list_id").alias("_list")).agg(
        count_if(outbound & F.col("sent_at").isNotNull()).cast("int").alias("_sent"),
        count_if(outbound & (F.col("status") == "responded")).cast("int").alias("_responded"),
        F.max(F.when(outbound, F.col("sent_at"))).alias("_last"),
        F.coalesce(F.max(opted_out), F.lit(False)).alias("_out"),
        F.min(F.when(opted_out, F.col("responded_at"))).alias("_out_at"))
    j = list_contacts.join(summed, (F.col("phone") == F.col("_phone")) & (F.col("list_id") == F.col("_list")), "left")
    new = {
        "message_count": F.coalesce("_sent", "message_count"),
        "response_count": F.coalesce("_responded", "response_count"),
        "last_message_at": F.coalesce("_last", "last_message_at"),
        "enroll_status": F.when(F.col("_out"), "opted_out").otherwise(F.col("enroll_status")),
        "opted_out_at": F.when(F.col("_out"), F.least("opted_out_at", "_out_at")).otherwise(F.col("opted_out_at")),
    }
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(value) for c, value in new.items()))
    new["updated_at"] = F.when(same, F.col("updated_at")).otherwise(F.current_timestamp() if now is None else now)
    return j.select(*(new[c].alias(c) if c in new else F.col(c) for c in list_contacts.columns))


def record_list_sync(store: TableStore, now: Column | None = None) -> DataFrame:
    """Write the list contacts as their messages leave them; returns them."""
    return store.commit(replaced={"list_contacts": sync_list_contacts(store.read("list_contacts"), store.read("messages"), now)})["list_contacts"]


def sync_list_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return record_list_sync(new_store(spark, root, "list-sync")).select(
        "id", "phone", "list_id", "enroll_status", "message_count", "response_count", "last_message_at", "opted_out_at")
