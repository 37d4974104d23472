"""Lead store maintenance: master view, backfills, expiry pruning and payload retention.

The four per-vertical stores are one table partitioned by ``vertical``;
backfills are anti joins on ids (no duplicates on rerun), pruning and
trimming rewrite only the partitions that hold affected rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import as_of_ts, days_before, is_blank
from leadframe.operators.gates import with_vertical
from leadframe.operators.joins import enabled_categories
from leadframe.operators.latest import earliest_by
from leadframe.plans.reports import expired_by_vertical, is_expired
from leadframe.settings import DEFAULT_VERTICAL, MID_TERM_RETENTION_DAYS, PAYLOAD_RETENTION_DAYS, VERTICALS
from leadframe.session import checkpoint_root
from leadframe.sources.store import FILE, TableStore, new_store
from leadframe.sources.tables import Tables


# -------------------------------------------------------------- master view
def latest_triggers(triggers: DataFrame) -> DataFrame:
    """Per ping: latest rtb and latest sms trigger (greatest triggered_at, then id), one aggregation."""
    t = triggers.filter(F.col("ping_id").isNotNull())

    def latest(flow: str):
        return F.max(F.when(F.col("flow") == flow, F.struct("triggered_at", "id", "action", "category_matched")))

    return t.groupBy(F.col("ping_id").alias("_t_ping")).agg(latest("rtb").alias("_rtb"), latest("sms").alias("_sms"))


def ping_master(pings: DataFrame, responses: DataFrame, mid_term: DataFrame, triggers: DataFrame) -> DataFrame:
    """Ping x its responses x its stored lead rows, with the latest rtb and sms triggers.

    Every join is on ping id, so all inputs are partitioned once on that key.
    """
    p = pings.select("id", "phone", "campaign", "publisher_id", "created_at")
    r = responses.select(F.col("ping_id").alias("_r_ping"), F.col("id").alias("response_id"), "bid_amount", "won")
    m = mid_term.filter(F.col("ping_id").isNotNull()).select(
        F.col("ping_id").alias("_m_ping"), F.col("id").alias("mts_id"), "vertical", "seq_state"
    )
    lt = latest_triggers(triggers)
    j = (
        p.join(r, p["id"] == r["_r_ping"], "left")
        .join(m, p["id"] == m["_m_ping"], "left")
        .join(lt, p["id"] == lt["_t_ping"], "left")
    )
    return j.select(
        "id", "phone", "campaign", "publisher_id", "created_at", "response_id", "bid_amount", "won", "mts_id",
        "vertical", "seq_state",
        F.col("_rtb.action").alias("rtb_action"), F.col("_rtb.triggered_at").alias("rtb_at"),
        F.col("_sms.action").alias("sms_action"), F.col("_sms.category_matched").alias("sms_category"),
        F.col("_sms.triggered_at").alias("sms_at"),
    )


def ping_master_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ping_master(t.pings, t.bid_responses, t.mid_term, t.sequence_triggers)


# ---------------------------------------------------------------- backfills
BACKFILL_COLUMNS = [
    "ping_id", "vertical", "phone", "zip", "publisher_id", "campaign", "rtb_status", "bid_amount", "buyer_id",
    "won", "requires_enrichment", "seq_state", "created_at", "expires_at",
]


def backfill_mid_term(pings: DataFrame, responses: DataFrame, mid_term: DataFrame, mappings: DataFrame,
                      retention_days: int = MID_TERM_RETENTION_DAYS) -> DataFrame:
    """Lead rows for pings not stored yet (with publisher and campaign), vertical and bid outcome.

    Presence is checked across all verticals; the ping's first response is the
    one with the smallest id.  Rerunning after appending the result adds nothing.
    """
    stored = mid_term.filter(F.col("ping_id").isNotNull()).select(F.col("ping_id").alias("id"))
    p = pings.filter(F.col("publisher_id").isNotNull() & F.col("campaign").isNotNull()).select(
        "id", "phone", "zip", "publisher_id", "campaign", "created_at"
    )
    p = p.join(stored, "id", "left_anti")
    first = earliest_by(responses, ["ping_id"], ["id"], ["bid_status", "bid_amount", "buyer_id", "won"],
                        prefix="_f_").withColumnRenamed("ping_id", "_f_ping")
    j = with_vertical(p.join(first, p["id"] == first["_f_ping"], "left"), mappings)
    needs = F.col("zip").isNull()
    return j.select(
        F.col("id").alias("ping_id"),
        "vertical", "phone", "zip", "publisher_id", "campaign",
        F.coalesce("_f_bid_status", F.lit("no_bid")).alias("rtb_status"),
        F.col("_f_bid_amount").alias("bid_amount"),
        F.col("_f_buyer_id").alias("buyer_id"),
        F.coalesce("_f_won", F.lit(False)).alias("won"),
        needs.alias("requires_enrichment"),
        F.when(needs, "enrichment_needed").otherwise("ringba_direct").alias("seq_state"),
        "created_at",
        (F.col("created_at") + F.make_dt_interval(F.lit(retention_days))).alias("expires_at"),
    )


def record_backfill(store: TableStore) -> DataFrame:
    """Append a lead for every ping without one to the lead store, and its row counts before and after to lead_backfills."""
    checkpoint_root(store.spark)
    leads = store.read("mid_term")
    missing = backfill_mid_term(store.read("pings"), store.read("bid_responses"), leads, store.read("category_mappings")).checkpoint()
    before = leads.count()
    counts = missing.agg(F.lit(before).cast("long").alias("rows_before"), (F.count(F.lit(1)) + before).alias("rows_after"))
    store.commit(appended={"mid_term": as_lead_rows(missing), "lead_backfills": counts})
    return missing


def backfill_mid_term_job(spark: SparkSession, root: str) -> DataFrame:
    return record_backfill(new_store(spark, root, "backfill-leads"))


def as_lead_rows(backfill: DataFrame) -> DataFrame:
    """Backfill rows in the lead-store layout, with ids derived from the ping id."""
    return backfill.select(
        F.xxhash64(F.lit("mid-term"), "ping_id").alias("id"),
        "ping_id", "vertical", "phone", "zip", "publisher_id", F.lit(None).cast("string").alias("subid"),
        "campaign", "rtb_status", "bid_amount", "buyer_id", "won", "seq_state", "requires_enrichment",
        F.lit(None).cast("timestamp").alias("enriched_at"), "created_at",
    )


def backfill_triggers(mid_term: DataFrame, triggers: DataFrame) -> DataFrame:
    """The missing rtb audit trigger of each stored lead that has none."""
    have = triggers.filter((F.col("flow") == "rtb") & F.col("mts_id").isNotNull()).select(
        F.col("mts_id").alias("id")
    )
    m = mid_term.join(have, "id", "left_anti")
    return m.select(
        F.col("id").alias("mts_id"), "ping_id", "phone", "vertical", "campaign", F.lit("rtb").alias("flow"),
        F.when(F.col("requires_enrichment"), "top_of_funnel").otherwise("ringba_direct").alias("action"),
        F.col("requires_enrichment").alias("was_enrichment_required"),
    )


def record_missing_triggers(store: TableStore, as_of: str | None = None) -> DataFrame:
    """Append the missing rtb triggers to the trigger audit; returns them."""
    checkpoint_root(store.spark)
    missing = backfill_triggers(store.read("mid_term"), store.read("sequence_triggers")).checkpoint()
    store.commit(appended={"sequence_triggers": missing.select(
        F.xxhash64(F.lit("rtb-backfill"), "mts_id").alias("id"), "*", as_of_ts(as_of).alias("triggered_at"))})
    return missing


def backfill_triggers_job(spark: SparkSession, root: str) -> DataFrame:
    return record_missing_triggers(new_store(spark, root, "backfill-triggers"))


# ------------------------------------------------------------------ pruning
def prune_mid_term(mid_term: DataFrame, as_of: str | None = None,
                   days: int = MID_TERM_RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """(remaining rows, removed count per vertical) for a 180-day expiry (strict)."""
    kept = mid_term.filter(~is_expired(F.col("created_at"), as_of, days))
    return kept, expired_by_vertical(mid_term, as_of).select("vertical", "expired")


def record_pruning(store: TableStore, as_of: str | None = None, days: int = MID_TERM_RETENTION_DAYS) -> DataFrame:
    """Remove expired leads, writing only files that hold some; their number per vertical goes to pruned_leads. Returns the rest."""
    checkpoint_root(store.spark)
    leads = store.read("mid_term")
    expired = leads.filter(is_expired(F.col("created_at"), as_of, days)).select("id", F.col(FILE).alias("file"), "vertical").checkpoint()
    store.commit(removed={"mid_term": expired.select("id", "file")},
                 appended={"pruned_leads": expired.groupBy("vertical").agg(F.count(F.lit(1)).alias("expired"))})
    return store.read("mid_term")


def prune_mid_term_job(spark: SparkSession, root: str) -> DataFrame:
    return record_pruning(new_store(spark, root, "prune")).select("id", "vertical", "phone", "created_at")


def affected_verticals(mid_term: DataFrame, as_of: str | None = None,
                       days: int = MID_TERM_RETENTION_DAYS) -> DataFrame:
    """Verticals holding at least one expired row: the only partitions a prune rewrites."""
    return mid_term.filter(is_expired(F.col("created_at"), as_of, days)).select("vertical").distinct()


# ------------------------------------------------------------ payload trim
def trim_column(df: DataFrame, column: str, as_of: str | None = None,
                keep_days: int = PAYLOAD_RETENTION_DAYS) -> DataFrame:
    """``df`` with ``column`` set to NULL on rows created before now minus ``keep_days``."""
    old = F.col("created_at") < days_before(as_of, keep_days)
    return df.withColumn(column, F.when(old, F.lit(None)).otherwise(F.col(column)))


def trim_payloads(pings: DataFrame, responses: DataFrame, as_of: str | None = None,
                  keep_days: int = PAYLOAD_RETENTION_DAYS) -> DataFrame:
    """Payload of every ping and response after retention: old payloads cleared."""
    p = trim_column(pings, "raw_payload", as_of, keep_days).select(
        F.lit("pings").alias("tbl"), F.col("id").alias("row_id"), F.col("raw_payload").alias("payload")
    )
    r = trim_column(responses, "raw_response", as_of, keep_days).select(
        F.lit("bid_responses").alias("tbl"), F.col("id").alias("row_id"), F.col("raw_response").alias("payload")
    )
    return p.unionByName(r)


def record_trimming(store: TableStore, as_of: str | None = None, keep_days: int = PAYLOAD_RETENTION_DAYS) -> dict[str, int]:
    """Clear old payloads in pings and responses, writing only files that still hold some; returns how many per table."""
    rewritten = {}
    for name, column in (("pings", "raw_payload"), ("bid_responses", "raw_response")):
        old = (F.col("created_at") < days_before(as_of, keep_days)) & F.col(column).isNotNull()
        files = store.files_of(store.read(name).filter(old).select(F.col(FILE).alias("file")))
        rewritten[name] = files, trim_column(store.read_files(name, files), column, as_of, keep_days)
    store.commit(rewritten=rewritten)
    return {name: len(files) for name, (files, _) in rewritten.items()}


def trim_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """The payloads that are left after old ones were cleared."""
    store = new_store(spark, root, "trim")
    record_trimming(store)
    return trim_payloads(store.read("pings"), store.read("bid_responses"))


# --------------------------------------------------- partition-level rewrites
def prune_store(store, as_of: str | None = None, days: int = MID_TERM_RETENTION_DAYS) -> DataFrame:
    """Prune a vertical-partitioned lead store in place: only verticals with expired rows are rewritten.

    ``store`` is a :class:`leadframe.sources.sinks.PartitionedTable` on
    ``vertical``.  Returns the removed-row counts per vertical.  A second prune
    at the same clock finds no expired rows and rewrites nothing.
    """
    current = store.read()
    removed = expired_by_vertical(current, as_of).select("vertical", "expired")
    affected = [r["vertical"] for r in affected_verticals(current, as_of, days).collect()]
    if affected:
        kept = current.filter(F.col("vertical").isin(affected) & ~is_expired(F.col("created_at"), as_of, days))
        store.replace(kept.checkpoint(), affected)
    return removed


def trim_store(store, column: str, as_of: str | None = None, keep_days: int = PAYLOAD_RETENTION_DAYS) -> int:
    """Clear ``column`` on old rows of a day-partitioned table, rewriting only days that still hold payloads.

    ``store`` is a :class:`leadframe.sources.sinks.PartitionedTable` on a
    ``day`` column.  Returns the number of day partitions rewritten (0 on a
    second run).
    """
    current = store.read()
    old = F.col("created_at") < days_before(as_of, keep_days)
    days_ = [str(r["day"]) for r in current.filter(old & F.col(column).isNotNull()).select("day").distinct().collect()]
    if days_:
        part = current.filter(F.col("day").cast("string").isin(days_))
        store.replace(trim_column(part, column, as_of, keep_days).checkpoint(), days_)
    return len(days_)


# ------------------------------------------------------------------ repair
def _route_key(c: str) -> Column:
    """A route id without the spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(F.col(c)), ascii_uppercase, ascii_lowercase)


def repair_leads(leads: DataFrame, routes: DataFrame, categories: DataFrame) -> DataFrame:
    """Leads with ``new_campaign``, ``new_vertical`` and ``moved``.

    A route id in place of the campaign gives way to the route's campaign.  The vertical
    follows the campaign's first enabled category, and stays where there is none.
    """
    campaigns = routes.filter(~is_blank("campaign")).groupBy(_route_key("rtb_id").alias("_route")).agg(
        F.min(F.struct("rtb_id", "campaign")).alias("_of_route"))
    first = enabled_categories(categories).groupBy(F.col("campaign").alias("_campaign")).agg(
        F.min(F.struct("category_key", "id", "vertical")).alias("_category"))
    known = F.when(F.col("_category.vertical").isin(*VERTICALS), F.col("_category.vertical")).otherwise(DEFAULT_VERTICAL)
    named = leads.join(campaigns, _route_key("campaign") == F.col("_route"), "left").select(
        *leads.columns, F.coalesce("_of_route.campaign", "campaign").alias("new_campaign"))
    placed = named.join(first, F.col("new_campaign") == F.col("_campaign"), "left").select(
        *named.columns, F.when(F.col("_category").isNull(), F.col("vertical")).otherwise(known).alias("new_vertical"))
    return placed.withColumn("moved", ~F.col("vertical").eqNullSafe(F.col("new_vertical")))


def record_repair(store: TableStore) -> DataFrame:
    """Write the files of the lead store anew that hold leads to repair; returns every lead with its repair."""
    leads = store.read("mid_term")
    repaired = repair_leads(leads.withColumn("file", F.col(FILE)), store.read("publisher_rtb_mappings"), store.read("category_mappings"))
    files = store.files_of(repaired.filter(F.col("moved") | ~F.col("campaign").eqNullSafe(F.col("new_campaign"))))
    new = {"campaign": "new_campaign", "vertical": "new_vertical"}
    rows = repaired.filter(F.col("file").isin(files)).select(*(F.col(new.get(c, c)).alias(c) for c in leads.columns))
    store.commit(rewritten={"mid_term": (files, rows)})
    return repaired.drop("file")


def repair_leads_job(spark: SparkSession, root: str) -> DataFrame:
    return record_repair(new_store(spark, root, "repair")).select("id", "vertical", "new_campaign", "new_vertical", "moved")
