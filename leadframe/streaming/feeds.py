"""Stream jobs over arriving files: ingest, event publication, live lead store,
incremental reads, hourly counts, postbacks, late-row quarantine, SMS batches, fan-out.

Every job is a ``foreachBatch`` (or built-in sink) over the same DataFrame
operators the batch jobs use; static tables (mappings, responses, DNC) are
read per micro-batch, so changes to them are picked up without a restart.
Repeated deliveries are removed against the rows already written by earlier
batches; the join includes a partition column of the sink (the delivery date, or
the range of the id), so only the partitions of the current batch's rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import count_if
from leadframe.operators.fanout import LEAD_COLUMNS, fanout_leads
from leadframe.operators.gates import with_vertical
from leadframe.operators.joins import with_responses
from leadframe.plans.decisions import batch_outbox, batch_records, sms_eligible
from leadframe.plans.ingest import ingest_pings, ingest_postbacks, parse_identity
from leadframe.plans.postbacks import postback_context, postback_log, reenroll_stages
from leadframe.operators.latest import latest_by
from leadframe.operators.merge import merge
from leadframe.session import work_dir
from leadframe.sources.sinks import VersionedTable, path_exists, read_batches, read_sink, write_batch
from leadframe.sources.tables import Tables
from leadframe.streaming.runtime import earlier_batches, run_to_end, start, table_stream

SINCE_DEFAULT = "2024-05-25 00:00:00"
# Rows of a batch that one task joins and sorts, where the batch's size decides on the number of tasks.
TASK_ROWS = 100_000


def _parts_of(batch: DataFrame, part: str) -> Column:
    """A condition for the values that ``part``, a partition column of a sink, has in the batch."""
    return F.col(part).isin([row[0] for row in batch.select(part).distinct().collect() if row[0] is not None])


def _not_seen(df: DataFrame, spark: SparkSession, sinks: list[str], batch_id: int, key: str, part: str) -> DataFrame:
    """Rows of ``df`` whose key was not written by an earlier batch to any of ``sinks``, which are partitioned by ``part``.

    Call it on the raw rows of a batch: their parts are found by a pass of its own.
    """
    earlier = [prev for prev in (earlier_batches(spark, sink, batch_id) for sink in sinks) if prev is not None]
    same_parts = _parts_of(df, part) if earlier else None
    for prev in earlier:
        df = df.join(prev.filter(same_parts).select(key, part).distinct(), [key, part], "left_anti")
    return df


def _dealt_by_key(batch: DataFrame, key: str, table: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The batch, and the rows of ``table`` whose ``column`` is in the range of its keys, dealt alike for a join.

    The number of tasks follows the number of rows, so a larger batch takes more tasks, not more memory in each.
    By the range the scan skips files and row groups.
    """
    ends = batch.agg(F.count("*").alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")).first()
    near = table.filter(F.lit(False) if ends["first"] is None else F.col(column).between(ends["first"], ends["last"]))
    tasks = max(ends["rows"], near.count()) // TASK_ROWS + 1
    return batch.repartition(tasks, key), near.repartition(tasks, column)


# ----------------------------------------------------------------- ingest
def ingest_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Ingest one micro-batch of ping requests, dropping requests written by earlier batches."""
    date = F.to_date("received_at")
    fresh = _not_seen(batch.withColumn("received_date", date), spark, [f"{out}/pings", f"{out}/quarantine"], batch_id,
                      "request_id", "received_date")
    return ingest_pings(fresh, Tables(spark, root).publisher_rtb_mappings).withColumn("received_date", date)


def start_ingest_pings(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None):
    """Stream raw ping requests into ``out/pings`` (accepted) and ``out/quarantine`` (rejected)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_batch(spark, root, batch, batch_id, out).persist()
        try:
            write_batch(rows.filter("accepted"), f"{out}/pings", batch_id, ["received_date"])
            write_batch(rows.filter("not accepted"), f"{out}/quarantine", batch_id, ["received_date"])
        finally:
            rows.unpersist()

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


INGESTED = ("request_id long, route string, phone string, zip string, zip_source string, publisher_id string, subid string, "
            "campaign string, received_at timestamp, accepted boolean, reject_reason string")


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/pings", INGESTED).unionByName(read_sink(spark, f"{out}/quarantine", INGESTED))


def ingest_pings_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "ingest-stream")
    q = start_ingest_pings(spark, root, table_stream(spark, root, "ping_bodies", max_files_per_trigger), out,
                           f"{out}/_checkpoint")
    run_to_end(q)
    return read_ingested(spark, out)


# ------------------------------------------------------------- ping events
EVENT = "request_id long, event_type string, phone string, zip string, publisher_id string, campaign string, received_at timestamp"


def start_publish_events(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None):
    """Publish one 'ping.received' JSON event per accepted request to ``out/events``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, root)
        date, sink = F.to_date("received_at").cast("string").alias("received_date"), f"{out}/events"
        if path_exists(spark, sink):
            sent = read_batches(spark, sink, f"{EVENT}, received_date string, batch long", "json").filter(F.col("batch") < batch_id)
            sent = sent.filter(_parts_of(batch.select(date), "received_date")).select("request_id")
            batch = batch.join(sent, "request_id", "left_anti")
        rows = ingest_pings(batch, t.publisher_rtb_mappings).filter("accepted")
        ev = rows.select("request_id", F.lit("ping.received").alias("event_type"), "phone", "zip", "publisher_id",
                         "campaign", "received_at", date)
        write_batch(ev, sink, batch_id, ["received_date"], fmt="json")

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def publish_ping_events_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "events")
    q = start_publish_events(spark, root, table_stream(spark, root, "ping_bodies", max_files_per_trigger), out,
                             f"{out}/_checkpoint")
    run_to_end(q)
    return read_sink(spark, f"{out}/events", EVENT, "json")


# --------------------------------------------------------- live lead store
STORED_LEAD = ("request_id long, phone string, zip string, publisher_id string, campaign string, vertical string, line_type string, "
               "requires_enrichment boolean, received_at timestamp")


def store_leads(ingested: DataFrame, raw: DataFrame, root_tables: Tables) -> DataFrame:
    """Accepted requests that pass the identity gate and carry publisher and campaign, routed to a vertical."""
    ident = parse_identity(raw, dedup=False).select(
        F.col("request_id").alias("_iid"), "line_type", "identity_pass"
    ).dropDuplicates(["_iid"])
    j = ingested.filter("accepted").join(ident, F.col("request_id") == F.col("_iid"), "left")
    j = j.filter(F.coalesce(F.col("identity_pass"), F.lit(True)) & F.col("publisher_id").isNotNull()
                 & F.col("campaign").isNotNull())
    j = with_vertical(j, root_tables.category_mappings)
    return j.select(
        F.xxhash64(F.lit("mid-term"), "request_id").alias("id"),
        "request_id", "phone", "zip", "publisher_id", "campaign", "vertical", "line_type",
        F.col("zip").isNull().alias("requires_enrichment"), "received_at", "received_date",
    )


def first_responses(leads: DataFrame) -> DataFrame:
    """A response row for each stored lead; no bidder has been asked yet, which is the status 'unconfigured'."""
    return leads.select(
        F.xxhash64(F.lit("response"), "request_id").alias("id"), F.xxhash64(F.lit("ping"), "request_id").alias("ping_id"),
        F.lit(False).alias("won"), F.lit(False).alias("call_forwarded"), F.lit("unconfigured").alias("bid_status"),
        F.lit("{}").alias("raw_response"), F.col("received_at").alias("created_at"), "received_date")


def start_mid_term(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None):
    """Live path: ingest, gate by publisher and line type, route to a vertical, store (ids stable on replay).

    Written below ``out``: accepted requests (pings), rejected ones (quarantine), leads (mid_term) and their responses.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, root)
        rows = ingest_batch(spark, root, batch, batch_id, out).persist()
        try:
            write_batch(rows.filter("accepted"), f"{out}/pings", batch_id, ["received_date"])
            write_batch(rows.filter("not accepted"), f"{out}/quarantine", batch_id, ["received_date"])
            leads = store_leads(rows, batch, t)
            write_batch(leads, f"{out}/mid_term", batch_id, ["vertical"])
            write_batch(first_responses(leads), f"{out}/responses", batch_id, ["received_date"])
        finally:
            rows.unpersist()

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def mid_term_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "mid-term-stream")
    q = start_mid_term(spark, root, table_stream(spark, root, "ping_bodies", max_files_per_trigger), out,
                       f"{out}/_checkpoint")
    run_to_end(q)
    return read_sink(spark, f"{out}/mid_term", STORED_LEAD)


# ---------------------------------------------------------- incremental read
def start_incremental(stream: DataFrame, since: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Pings created after ``since`` into a parquet sink (exactly once via the sink's commit log)."""
    rows = stream.filter(F.col("created_at") > F.to_timestamp(F.lit(since))).select(
        "id", "phone", "zip", "publisher_id", "campaign", "created_at")
    return start(rows.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def incremental_pings_job(spark: SparkSession, root: str, since: str = SINCE_DEFAULT,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "incremental")
    q = start_incremental(table_stream(spark, root, "pings", max_files_per_trigger), since, f"{out}/rows",
                          f"{out}/_checkpoint")
    run_to_end(q)
    return spark.read.parquet(f"{out}/rows")


# ------------------------------------------------------------ hourly volume
def hourly_counts_stream(stream: DataFrame, responses: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Tumbling one-hour counts of pings joined to their (static) responses, with a watermark."""
    p = stream.select("id", "created_at").withWatermark("created_at", lateness)
    j = with_responses(p, responses)
    return j.groupBy(F.window("created_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        count_if(F.col("bid_amount").isNotNull()).alias("bids"),
        F.avg("response_time_ms").alias("avg_ms"),
    ).select(F.col("window.start").alias("window_start"), "pings", "bids", "avg_ms")


def start_hourly_volume(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None):
    """Hourly counts in update mode; each batch writes the windows it changed."""
    agg = hourly_counts_stream(stream, Tables(spark, root).bid_responses)
    w = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/hourly", bid))
    return start(w, checkpoint, trigger)


def read_latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The current value of every window: its row from the latest batch that changed it."""
    rows = read_sink(spark, f"{out}/hourly", "window_start timestamp, pings long, bids long, avg_ms double, batch long")
    best = rows.groupBy("window_start").agg(F.max(F.struct("batch", "pings", "bids", "avg_ms")).alias("_l"))
    return best.select("window_start", "_l.pings", "_l.bids", "_l.avg_ms")


def read_latest_days(spark: SparkSession, out: str) -> DataFrame:
    """Pings and bids per UTC day, from the current hourly windows."""
    return read_latest_windows(spark, out).groupBy(F.to_date("window_start").alias("day")).agg(
        F.sum("pings").alias("pings"), F.sum("bids").alias("bids"))


def hourly_volume_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "hourly-stream")
    q = start_hourly_volume(spark, root, table_stream(spark, root, "pings", max_files_per_trigger), out,
                            f"{out}/_checkpoint")
    run_to_end(q)
    return read_latest_windows(spark, out)


# ---------------------------------------------------------------- postbacks
LOGGED_POSTBACK = "postback_id long, phone string, ping_id long, final_action string"


def id_part(postback_id: str = "postback_id") -> Column:
    """The log partition of a postback: neighbouring ids share one, and there are at most 1024 whatever the ids are."""
    return F.pmod(F.floor(F.col(postback_id) / 100_000), F.lit(1024)).cast("int")


def start_postbacks(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                    as_of: str | None = None, trigger: dict | None = None):
    """Process arriving postbacks; ids already logged by earlier batches are skipped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, root)
        batch = batch.withColumn("id_part", id_part())
        fresh = _not_seen(batch, spark, [f"{out}/log", f"{out}/quarantine"], batch_id, "postback_id", "id_part")
        parsed = ingest_postbacks(fresh).persist()
        try:
            rejected = parsed.filter(F.col("reject_reason").isNotNull())
            write_batch(rejected.withColumn("id_part", id_part()), f"{out}/quarantine", batch_id, ["id_part"])
            ctx = postback_context(fresh, t.pings, t.mid_term, t.dnc_list, t.category_mappings, t.list_contacts,
                                   as_of, narrow=True, parsed=parsed)
            log = postback_log(reenroll_stages(ctx), with_trace=True)
            write_batch(log.withColumn("id_part", id_part()), f"{out}/log", batch_id, ["id_part"])
        finally:
            parsed.unpersist()

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def process_postbacks_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                                 ) -> DataFrame:
    out = work_dir(spark, "postback-stream")
    q = start_postbacks(spark, root, table_stream(spark, root, "postbacks", max_files_per_trigger), out,
                        f"{out}/_checkpoint")
    run_to_end(q)
    return read_sink(spark, f"{out}/log", LOGGED_POSTBACK)


# ------------------------------------------------------- late-row quarantine
def start_late_quarantine(stream: DataFrame, out: str, checkpoint: str, lateness_seconds: int = 3600,
                          trigger: dict | None = None):
    """Route requests older than the event-time watermark (max received so far minus lateness) to quarantine.

    The watermark of a batch comes from the batches before it, as in Spark's
    own watermark, and is recomputed identically when a batch is replayed.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = earlier_batches(spark, f"{out}/batch_max", batch_id)
        wm = None
        if prev is not None:
            # One scalar: the latest arrival time of all earlier batches.
            wm = prev.agg(F.unix_micros(F.max("max_received_at")).alias("m")).first()["m"]
        rows = batch.withColumn(
            "_wm",
            (F.timestamp_micros(F.lit(wm)) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds)))
            if wm is not None else F.lit(None).cast("timestamp"),
        )
        late = F.coalesce(F.col("received_at") < F.col("_wm"), F.lit(False))
        rows = rows.withColumn("late", late).withColumn("watermark", F.col("_wm")).drop("_wm")
        rows = rows.persist()
        try:
            write_batch(rows.filter("late"), f"{out}/quarantine", batch_id)
            write_batch(rows.filter("not late"), f"{out}/passed", batch_id)
            write_batch(batch.agg(F.max("received_at").alias("max_received_at")), f"{out}/batch_max", batch_id)
        finally:
            rows.unpersist()

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def late_pings_quarantine_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                              lateness_seconds: int = 3600) -> DataFrame:
    out = work_dir(spark, "late-quarantine")
    q = start_late_quarantine(table_stream(spark, root, "ping_bodies", max_files_per_trigger), out,
                              f"{out}/_checkpoint", lateness_seconds)
    run_to_end(q)
    schema = "request_id long, route string, received_at timestamp, late boolean, watermark timestamp"
    return read_sink(spark, f"{out}/passed", schema).unionByName(read_sink(spark, f"{out}/quarantine", schema))


# ------------------------------------------------------------------ SMS batch
def merge_latest_by_phone(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The latest ping per phone after adding a batch of pings (idempotent: a replay changes nothing)."""
    fresh = latest_by(batch, ["phone"], ["created_at", "id"], ["campaign"])
    if current is None:
        return fresh

    def newer(t, s):
        return F.struct(s("created_at"), s("id")) > F.struct(t("created_at"), t("id"))

    rules = {c: (lambda t, s, c=c: F.when(newer(t, s), s(c)).otherwise(t(c))) for c in ("created_at", "id", "campaign")}
    return merge(current, fresh, ["phone"], update=rules, null_safe=False)


def start_sms_batches(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None):
    """Every trigger: fold the new pings into the latest-ping-per-phone table, select every eligible
    phone, record outbox, contacts and triggers.

    The per-phone table holds one row per phone, so a trigger costs the new
    pings plus one row per phone, not every ping ever seen.  The clock of a
    batch is the latest ping time seen, so a replay decides the same way;
    contacts recorded by earlier batches suppress their phones.
    """
    latest_table = VersionedTable(spark, f"{out}/latest_by_phone")

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, root)
        current = latest_table.read() if latest_table.exists() else None
        latest = merge_latest_by_phone(current, batch.select("id", "phone", "campaign", "created_at"))
        latest_table.commit(latest)
        latest = latest_table.read()
        # Formatted by Spark in the session's zone; a collected timestamp would be in this process's own.
        as_of = latest.agg(F.date_format(F.max("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()["m"]
        if as_of is None:
            return
        contacts = t.contact_history
        prev = earlier_batches(spark, f"{out}/contact_history", batch_id)
        if prev is not None:
            contacts = contacts.unionByName(prev.drop("batch"), allowMissingColumns=True)
        sel = sms_eligible(latest, t.category_mappings, contacts, as_of, limit=None).persist()
        try:
            new_contacts, triggers = batch_records(sel, as_of)
            write_batch(batch_outbox(sel), f"{out}/outbox", batch_id)
            write_batch(new_contacts, f"{out}/contact_history", batch_id)
            write_batch(triggers, f"{out}/sequence_triggers", batch_id)
        finally:
            sel.unpersist()

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def sms_batch_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "sms-batches")
    q = start_sms_batches(spark, root, table_stream(spark, root, "pings", max_files_per_trigger), out,
                          f"{out}/_checkpoint")
    run_to_end(q)
    return read_batches(spark, f"{out}/outbox").drop("batch")


# ------------------------------------------------------------------- fan-out
def start_fanout(spark: SparkSession, root: str, stream: DataFrame, endpoints: DataFrame, out: str,
                 checkpoint: str, trigger: dict | None = None):
    """Forward arriving pings: one (id, endpoint) row per match, written per endpoint folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        won = Tables(spark, root).bid_responses.filter("won").select("ping_id", "won")
        pings, responses = _dealt_by_key(batch.select(LEAD_COLUMNS), "id", won, "ping_id")
        write_batch(fanout_leads(pings, responses, endpoints), f"{out}/outbound", batch_id, ["endpoint"])

    return start(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def fanout_stream(spark: SparkSession, root: str, endpoints: DataFrame, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    out = work_dir(spark, "fanout-stream")
    q = start_fanout(spark, root, table_stream(spark, root, "pings", max_files_per_trigger), endpoints, out,
                     f"{out}/_checkpoint")
    run_to_end(q)
    return read_sink(spark, f"{out}/outbound", "id long, endpoint string")


# ---------------------------------------------------------- unanswered pings
ANSWER_SECONDS = 2
# Statuses of a response that isn't an answer of the bidder.
NOT_ANSWERED = ("timeout", "error", "unconfigured")


def answer_status(pings: DataFrame, responses: DataFrame, seconds: int = ANSWER_SECONDS) -> DataFrame:
    """Each ping with ``reason``, why the bidder gave no answer in time; NULL when it did.

    The reason is the status of the ping's first response (by id) in time, 'no_response' without any.
    """
    r = responses.select("ping_id", F.col("id").alias("_rid"), "bid_status", F.col("created_at").alias("_at"))
    waited = F.unix_micros("_at") - F.unix_micros("created_at")
    timely = (F.col("id") == F.col("ping_id")) & waited.between(0, seconds * 1_000_000)
    answered = ~F.coalesce(F.col("bid_status").isin(*NOT_ANSWERED), F.lit(False)) & F.col("_rid").isNotNull()
    columns = ["id", "publisher_id", "campaign", "created_at"]
    per_ping = pings.select(*columns).join(r, timely, "left").groupBy(*columns).agg(
        F.max(answered).alias("_answered"), F.min(F.when(F.col("_rid").isNotNull(), F.struct("_rid", "bid_status"))).alias("_first"))
    return per_ping.select(*columns, F.when(~F.col("_answered"), F.coalesce("_first.bid_status", F.lit("no_response"))).alias("reason"))


def start_unanswered(pings: DataFrame, responses: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Judge pings anew whenever they or responses to them arrive, in any order and however late.

    Both streams are kept below ``out`` by UTC day.  A batch reads the days that its rows can meet a partner on, and
    writes the status of the pings that it touches to ``out/status``.
    """
    spark = pings.sparkSession
    none = F.lit(None).cast("string")
    events = pings.select(F.lit("ping").alias("kind"), F.col("id").alias("ping_id"), "id", "publisher_id", "campaign",
                          none.alias("bid_status"), "created_at").unionByName(
        responses.select(F.lit("response").alias("kind"), "ping_id", "id", none.alias("publisher_id"), none.alias("campaign"),
                         "bid_status", "created_at"))
    margin = F.make_dt_interval(secs=F.lit(ANSWER_SECONDS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", F.to_date("created_at")).persist()
        try:
            for kind in ("ping", "response"):
                write_batch(batch.filter(F.col("kind") == kind), f"{out}/{kind}", batch_id, ["day"])
            days = batch.select(F.explode(F.array("day", F.to_date(F.col("created_at") - margin), F.to_date(F.col("created_at") + margin))).alias("day"))
            near, touched = _parts_of(days, "day"), batch.select("ping_id").distinct()
            schema = "ping_id long, id long, publisher_id string, campaign string, bid_status string, created_at timestamp, day date, batch long"
            kept = {kind: read_sink(spark, f"{out}/{kind}", schema).filter(near & (F.col("batch") <= batch_id)).join(touched, "ping_id", "left_semi")
                    for kind in ("ping", "response")}
            write_batch(answer_status(kept["ping"], kept["response"]), f"{out}/status", batch_id)
        finally:
            batch.unpersist()

    return start(events.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_unanswered(spark: SparkSession, out: str) -> DataFrame:
    """The pings whose latest status is that nobody answered them in time."""
    fields = ["publisher_id", "campaign", "created_at", "reason"]
    status = read_sink(spark, f"{out}/status", "id long, publisher_id string, campaign string, created_at timestamp, reason string, batch long")
    latest = status.groupBy("id").agg(F.max(F.struct("batch", *fields)).alias("_s"))
    return latest.select("id", *(f"_s.{f}" for f in fields)).filter(F.col("reason").isNotNull())


def unanswered_pings_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "unanswered")
    run_to_end(start_unanswered(*(table_stream(spark, root, name, max_files_per_trigger) for name in ("pings", "bid_responses")),
                                out, f"{out}/_checkpoint"))
    return read_unanswered(spark, out)
