"""Stateful streams: the 60-second repeat rule and the 30-day SMS send rule, per key.

Both rules are order-dependent folds over a key's rows in (time, id) order, and
rows may arrive up to ``lateness`` after later rows.  Keys are hashed into a
fixed number of state groups.  The state of a group is cut into time slices, each
one value of its own in the state store:

* ``rows``: the slice's rows that a late row can still change, with their decisions;
* ``last``: per key the time of the slice's last accepted row, the border that
  later slices start from.

New rows load their own slices only.  When the border of a key moves, the slices
after it are decided again for that key, until the border stays where it was.  So
a key with a large share of the rows costs the slices that its new rows touch, and
no value holds more than one slice of it.  Only new and changed decisions are
emitted; the sink keeps the latest one per row.  Timers in event time drop a
slice once no arriving row can reach it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from leadframe.operators.asof import running_max
from leadframe.operators.joins import enabled_categories
from leadframe.session import checkpoint_root, work_dir
from leadframe.settings import DEDUP_WINDOW_SECONDS, SUPPRESSION_DAYS
from leadframe.sources.sinks import read_batches, write_batch
from leadframe.sources.tables import Tables
from leadframe.streaming.runtime import run_to_end, start, table_stream

ROWS_SCHEMA = "key array<string>, t array<long>, id array<long>, eligible array<boolean>, blocked array<boolean>, decision array<string>"
LAST_SCHEMA = "key array<string>, t array<long>"
DECISION_SCHEMA = "id long, t long, decision string"

KEY_SEP = "\u001f"

# State groups per stream. A restart finds its state by group, so a stream keeps its count as long as
# its checkpoint; it doesn't depend on settings that may change between runs.
STATE_BUCKETS = 64
# Rows up to 72 hours late count; the hour on top keeps those that are exactly that late.
LATENESS_HOURS = 73

HOUR = 3_600_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SlicedFold(StatefulProcessor):
    """Decides rows (key, t, id, eligible, blocked): 'accepted', 'blocked' or 'ineligible'; times are microseconds.

    A row is blocked when it is flagged so or when it comes less than ``window`` after the
    key's last accepted row (``strict``; otherwise also exactly ``window`` after it).
    """

    def __init__(self, window: int, strict: bool, lateness: int, slice_length: int):
        self.window, self.strict, self.lateness, self.length = window, strict, lateness, slice_length
        self.reach = -(-window // slice_length)  # slices that an accepted row can block rows in, after its own

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getMapState("rows", "slice long", ROWS_SCHEMA)
        self.last = handle.getMapState("last", "slice long", LAST_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = defaultdict(list)
        newest = 0
        for frame in rows:
            for k, t, i, eligible, blocked in zip(*(frame[c].tolist() for c in ("key", "t", "id", "eligible", "blocked"))):
                arrived[t // self.length].append((k, t, i, eligible, blocked, None))
                newest = max(newest, t)
        # No row that is still to come can be older than this.
        settled = max(timerValues.getCurrentWatermarkInMs() * 1000, newest - self.lateness)

        stored = {s for (s,) in self.rows.keys()}
        borders = {s: None for (s,) in self.last.keys()}  # read when first needed
        moved = defaultdict(set)  # slice -> keys whose border before it has moved
        todo = list(arrived)
        heapq.heapify(todo)
        changed = []
        done = None
        while todo:
            s = heapq.heappop(todo)
            if s == done:
                continue
            done = s
            rows_of = defaultdict(list)
            for row in [*(zip(*self.rows.getValue((s,))) if s in stored else ()), *arrived.get(s, ())]:
                rows_of[row[0]].append(row)
            before = [self._border(borders, r) for r in range(s - self.reach, s) if r in borders]
            border = dict(self._border(borders, s)) if s in borders else {}
            due = {row[0] for row in arrived.get(s, ())} | moved.pop(s, set())
            for k in due & rows_of.keys():
                entry = max((b[k] for b in before if k in b), default=None)
                decided, accepted = self._fold(sorted(rows_of[k], key=lambda row: row[1:3]), entry)
                changed += [(new[2], new[1], new[5]) for new, old in decided if new[5] != old]
                rows_of[k] = [new for new, _ in decided]
                if accepted != border.get(k):
                    border.pop(k, None)
                    if accepted is not None:
                        border[k] = accepted
                    for later in range(s + 1, s + self.reach + 1):
                        if later in stored or later in arrived:
                            moved[later].add(k)
                            heapq.heappush(todo, later)
            borders[s] = border
            end = (s + 1) * self.length
            if end > settled:
                self.rows.updateValue((s,), tuple(map(list, zip(*(row for k in rows_of for row in rows_of[k])))))
                stored.add(s)
            if end + self.window > settled:
                self.last.updateValue((s,), (list(border), list(border.values())))
        self._wake(timerValues)
        if changed:
            yield pd.DataFrame(changed, columns=["id", "t", "decision"])

    def _border(self, borders: dict, s: int) -> dict:
        if borders[s] is None:
            borders[s] = dict(zip(*self.last.getValue((s,))))
        return borders[s]

    def _fold(self, rows: list[tuple], last: int | None) -> tuple[list[tuple[tuple, str | None]], int | None]:
        """Each row with its new decision beside its old one, and the time of the last row accepted here."""
        out, accepted = [], None
        for k, t, i, eligible, blocked, old in rows:
            near = last is not None and (t - last < self.window or (not self.strict and t - last == self.window))
            decision = "blocked" if blocked or near else "accepted" if eligible else "ineligible"
            if decision == "accepted":
                last = accepted = t
            out.append(((k, t, i, eligible, blocked, decision), old))
        return out, accepted

    def _wake(self, timerValues) -> None:
        """Set a timer for the first slice that is to be dropped."""
        ends = [(s + 1) * self.length for (s,) in self.rows.keys()] + [(s + 1) * self.length + self.window for (s,) in self.last.keys()]
        if ends:
            self.handle.registerTimer(max(min(ends) // 1000, timerValues.getCurrentWatermarkInMs()) + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        for state, hold in ((self.rows, 0), (self.last, self.window)):
            for (s,) in list(state.keys()):
                if (s + 1) * self.length + hold <= watermark:
                    state.removeKey((s,))
        self._wake(timerValues)
        return iter(())

    def close(self) -> None:
        pass


def decide_stream(events: DataFrame, keys: list[str], window: int, strict: bool, lateness_hours: int,
                  buckets: int, slice_length: int) -> DataFrame:
    """Decisions of a stream of (keys, id, created_at, eligible, blocked) rows.

    Keys are spread over ``buckets`` state groups by hash.  One micro-batch's rows of a
    group are held in a task, so bound the batches of a backfill by files per trigger.
    """
    key = F.concat_ws(KEY_SEP, *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    ev = events.select(
        F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket"), key.alias("key"), "id",
        F.unix_micros("created_at").alias("t"), "eligible", "blocked", "created_at",
    ).withWatermark("created_at", f"{lateness_hours} hours")
    fold = SlicedFold(window, strict, lateness_hours * HOUR, slice_length)
    return ev.groupBy("bucket").transformWithStateInPandas(fold, DECISION_SCHEMA, "Update", "EventTime")


def start_decisions(decisions: DataFrame, out: str, checkpoint: str, trigger: dict | None):
    """Start writing decisions to ``out/decisions``, with the state in RocksDB, which values per slice need."""
    conf, name = decisions.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, ROCKSDB)
    try:  # a stream takes the settings of the moment it starts
        return start(decisions.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: write_batch(df, f"{out}/decisions", batch_id)), checkpoint, trigger)
    finally:
        conf.set(name, before)


def latest_decisions(spark: SparkSession, sink: str) -> DataFrame:
    """The last emitted decision of every row id."""
    rows = read_batches(spark, sink)
    best = rows.groupBy("id").agg(F.max(F.struct("batch", "t", "decision")).alias("_l"))
    return best.select("id", F.col("_l.t").alias("t"), F.col("_l.decision").alias("decision"))


# ----------------------------------------------------------------- dedup
def start_dedup_stream(stream: DataFrame, out: str, checkpoint: str, window_seconds: int = DEDUP_WINDOW_SECONDS,
                       lateness_hours: int = LATENESS_HOURS, buckets: int = STATE_BUCKETS, trigger: dict | None = None):
    """The (phone, zip) 60-second rule kept as streaming state; decisions go to ``out/decisions``."""
    ev = stream.select(
        "id", "phone", F.coalesce("zip", F.lit("null")).alias("zip_key"), "created_at",
        F.lit(True).alias("eligible"), F.lit(False).alias("blocked"),
    )
    dec = decide_stream(ev, ["phone", "zip_key"], window_seconds * 1_000_000, True, lateness_hours, buckets, HOUR)
    return start_decisions(dec, out, checkpoint, trigger)


def dedup_ttl_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = work_dir(spark, "dedup-stream")
    q = start_dedup_stream(table_stream(spark, root, "pings", max_files_per_trigger), out, f"{out}/_checkpoint")
    run_to_end(q)
    dec = latest_decisions(spark, f"{out}/decisions")
    p = Tables(spark, root).pings.select("id", "phone", "zip", "created_at")
    return p.join(dec, "id", "inner").select("id", "phone", "zip", "created_at",
                                            (F.col("decision") == "blocked").alias("is_dup"))


# ---------------------------------------------------------- SMS suppression
def contact_block_intervals(contacts: DataFrame, days: int = SUPPRESSION_DAYS, bucket_seconds: int = 3600
                            ) -> DataFrame:
    """Per phone, merged intervals [first contact, last contact + window] of SMS contacts.

    A time is within the window after some contact exactly when it lies in one
    of these disjoint intervals; a phone has at most (time span / window) + 1 of
    them, however many contacts it has.
    """
    w = days * 86400 * 1_000_000
    c = contacts.filter(F.col("contact_type") == "sms").select(
        "phone", "contacted_at", "id", F.unix_micros("contacted_at").alias("_c"))
    c = running_max(c, ["phone"], "contacted_at", ["contacted_at", "id"], "_c", "_prev", bucket_seconds,
                    inclusive=False)
    c = c.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_c") - F.col("_prev") > w), F.col("_c")))
    c = running_max(c, ["phone"], "contacted_at", ["contacted_at", "id"], "_start", "_island", bucket_seconds,
                    inclusive=True)
    g = c.groupBy("phone", "_island").agg(F.max("_c").alias("_last"))
    return g.select(F.col("phone").alias("_bp"), F.col("_island").alias("block_from"),
                    (F.col("_last") + F.lit(w)).alias("block_to"))


def sms_events(pings: DataFrame, contacts: DataFrame, mappings: DataFrame, days: int = SUPPRESSION_DAYS
               ) -> DataFrame:
    """Pings (batch or stream) with eligible (campaign has an enabled category) and contact-blocked flags.

    The blocked intervals are found once, so that a stream doesn't read the contact history for every batch.
    """
    checkpoint_root(contacts.sparkSession)
    cats = enabled_categories(mappings).select(F.col("campaign").alias("_cc")).distinct()
    blocks = contact_block_intervals(contacts, days).checkpoint()
    p = pings.select("id", "phone", "campaign", "created_at").withColumn("_t", F.unix_micros("created_at"))
    p = p.join(cats, F.col("campaign") == F.col("_cc"), "left")
    p = p.join(blocks, (F.col("phone") == F.col("_bp")) & (F.col("_t") >= F.col("block_from"))
               & (F.col("_t") <= F.col("block_to")), "left")
    return p.select("id", "phone", "created_at", F.col("_cc").isNotNull().alias("eligible"),
                    F.col("_bp").isNotNull().alias("blocked"))


def start_sms_suppression_stream(spark: SparkSession, root: str, stream: DataFrame, out: str, checkpoint: str,
                                 days: int = SUPPRESSION_DAYS, lateness_hours: int = LATENESS_HOURS,
                                 buckets: int = STATE_BUCKETS, trigger: dict | None = None):
    """Per-phone send state seeded from the SMS contact history; decisions go to ``out/decisions``."""
    t = Tables(spark, root)
    ev = sms_events(stream, t.contact_history, t.category_mappings, days)
    dec = decide_stream(ev, ["phone"], days * 24 * HOUR, False, lateness_hours, buckets, 24 * HOUR)
    return start_decisions(dec, out, checkpoint, trigger)


def sms_action_of(decision) -> F.Column:
    return (F.when(decision == "blocked", "sms_suppressed").when(decision == "ineligible", "no_category")
            .otherwise("campaignkit_trigger"))


def sms_suppression_stream_job(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                               ) -> DataFrame:
    out = work_dir(spark, "sms-suppression-stream")
    q = start_sms_suppression_stream(spark, root, table_stream(spark, root, "pings", max_files_per_trigger), out,
                                     f"{out}/_checkpoint")
    run_to_end(q)
    dec = latest_decisions(spark, f"{out}/decisions")
    p = Tables(spark, root).pings.select("id", "phone", "created_at")
    return p.join(dec, "id", "inner").select("id", "phone", "created_at", sms_action_of(F.col("decision"))
                                            .alias("sms_action"))
