"""Stream jobs equal their batch jobs, across micro-batches, repeated deliveries,
late rows and a stop/restart from the checkpoint."""

from __future__ import annotations

import contextlib
import io
import os
import random
import re
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadframe.plans import ingest, postbacks, sequencing
from leadframe.operators.fanout import fanout_leads
from leadframe.sources.sinks import read_batches, read_sink, write_batch
from leadframe.sources.tables import Tables, table_path
from leadframe.streaming import feeds, stateful
from leadframe.streaming.runtime import read_stream, run_to_end, table_stream
from tests.frames import assert_same_rows


def split_table(root: str, table: str, time_col: str, late_share: float = 0.1, seed: int = 1):
    """Write a table as one file per UTC day, moving a share of rows into the next day's file.

    Moved rows arrive after rows up to a day later than themselves, inside the
    72-hour lateness the stream jobs allow.  Returns (folder, files in order).
    """
    schema = pq.read_schema(table_path(root, table))
    df = pd.read_parquet(table_path(root, table)).sort_values(time_col).reset_index(drop=True)
    rng = np.random.default_rng(seed)
    day = df[time_col].dt.floor("D")
    days = {d: i for i, d in enumerate(sorted(day.unique()))}
    slot = day.map(days).to_numpy() + (rng.random(len(df)) < late_share).astype(int)
    slot = np.minimum(slot, len(days) - 1)
    folder = tempfile.mkdtemp(prefix=f"{table}-parts-")
    files = []
    start = 1_700_000_000
    for k in range(len(days)):
        part = df[slot == k]
        if len(part):
            path = os.path.join(folder, f"part-{k:04d}.parquet")
            pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
            # File streams take files in modification-time order: make it the day order.
            os.utime(path, (start + k, start + k))
            files.append(path)
    return folder, files


def staged(files, upto):
    """A folder holding the first ``upto`` files (a feed that has only delivered part of its files)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for f in files[:upto]:
        shutil.copy2(f, folder)
    return folder


def add_rest(folder, files, upto):
    for f in files[upto:]:
        shutil.copy2(f, folder)


def test_ingest_stream_resumes_and_equals_batch(spark, sf001):
    _, files = split_table(sf001, "ping_bodies", "received_at")
    feed = staged(files, 3)
    out = tempfile.mkdtemp(prefix="ingest-out-")
    ck = os.path.join(out, "_checkpoint")
    run_to_end(feeds.start_ingest_pings(spark, sf001, read_stream(spark, feed, "ping_bodies", 1), out, ck))
    add_rest(feed, files, 3)
    run_to_end(feeds.start_ingest_pings(spark, sf001, read_stream(spark, feed, "ping_bodies", 4), out, ck))
    got = feeds.read_ingested(spark, out).toPandas()
    expected = ingest.ingest_pings_job(spark, sf001).toPandas()
    assert got.request_id.is_unique
    assert_same_rows(got, expected)


def test_postback_stream_equals_batch(spark, sf001):
    _, files = split_table(sf001, "postbacks", "received_at")
    feed = staged(files, 20)
    out = tempfile.mkdtemp(prefix="pb-out-")
    ck = os.path.join(out, "_checkpoint")
    run_to_end(feeds.start_postbacks(spark, sf001, read_stream(spark, feed, "postbacks", 10), out, ck))
    add_rest(feed, files, 20)
    run_to_end(feeds.start_postbacks(spark, sf001, read_stream(spark, feed, "postbacks", 30), out, ck))
    got = read_batches(spark, f"{out}/log").select("postback_id", "phone", "ping_id", "final_action").toPandas()
    expected = postbacks.process_postbacks_job(spark, sf001).select("postback_id", "phone", "ping_id",
                                                                   "final_action").toPandas()
    assert got.postback_id.is_unique
    assert_same_rows(got, expected)


def test_dedup_stream_with_late_rows_equals_batch(spark, sf001):
    _, files = split_table(sf001, "pings", "created_at", late_share=0.15)
    feed = staged(files, 40)
    out = tempfile.mkdtemp(prefix="dedup-out-")
    ck = os.path.join(out, "_checkpoint")
    run_to_end(stateful.start_dedup_stream(read_stream(spark, feed, "pings", 15), out, ck, buckets=16))
    add_rest(feed, files, 40)
    run_to_end(stateful.start_dedup_stream(read_stream(spark, feed, "pings", 15), out, ck, buckets=16))
    dec = stateful.latest_decisions(spark, f"{out}/decisions").toPandas().set_index("id")["decision"]
    batch = sequencing.dedup_ttl_job(spark, sf001).toPandas().set_index("id")["is_dup"]
    assert len(dec) == len(batch)
    assert ((dec == "blocked") == batch.reindex(dec.index)).all()


def test_sms_suppression_stream_equals_batch(spark, sf001):
    feed, _ = split_table(sf001, "pings", "created_at", late_share=0.15, seed=4)
    out = tempfile.mkdtemp(prefix="sms-out-")
    run_to_end(stateful.start_sms_suppression_stream(spark, sf001, read_stream(spark, feed, "pings", 20), out,
                                                     os.path.join(out, "_checkpoint"), buckets=16))
    dec = stateful.latest_decisions(spark, f"{out}/decisions").select(
        "id", stateful.sms_action_of(F.col("decision")).alias("a")).toPandas().set_index("id")["a"]
    batch = sequencing.sms_suppression_job(spark, sf001).toPandas().set_index("id")["sms_action"]
    assert dec.sort_index().equals(batch.sort_index())


def test_hourly_stream_equals_batch_counts(spark, sf001):
    feed, _ = split_table(sf001, "pings", "created_at", late_share=0.1)
    out = tempfile.mkdtemp(prefix="hourly-out-")
    run_to_end(feeds.start_hourly_volume(spark, sf001, read_stream(spark, feed, "pings", 20), out,
                                         os.path.join(out, "_checkpoint")))
    got = feeds.read_latest_windows(spark, out).toPandas()
    days = feeds.read_latest_days(spark, out).toPandas()
    assert_same_rows(days, got.assign(day=got.window_start.dt.date).groupby("day", as_index=False)[["pings", "bids"]].sum())
    t = Tables(spark, sf001)
    from leadframe.operators.joins import with_responses
    from leadframe.functions.columns import count_if
    j = with_responses(t.pings.select("id", "created_at"), t.bid_responses)
    expected = j.groupBy(F.date_trunc("hour", "created_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("pings"), count_if(F.col("bid_amount").isNotNull()).alias("bids"),
        F.avg("response_time_ms").alias("avg_ms")).toPandas()
    assert_same_rows(got, expected)


def test_incremental_pings_restart(spark, sf001):
    _, files = split_table(sf001, "pings", "created_at", late_share=0.2)
    feed = staged(files, 40)
    out = tempfile.mkdtemp(prefix="incr-out-")
    ck = os.path.join(out, "_checkpoint")
    since = "2024-05-25 00:00:00"
    run_to_end(feeds.start_incremental(read_stream(spark, feed, "pings", 20), since, f"{out}/rows", ck))
    add_rest(feed, files, 40)
    run_to_end(feeds.start_incremental(read_stream(spark, feed, "pings", 20), since, f"{out}/rows", ck))
    got = spark.read.parquet(f"{out}/rows").toPandas()
    p = pd.read_parquet(table_path(sf001, "pings"))
    expected = p[p.created_at > pd.Timestamp("2024-05-25", tz="UTC")][list(got.columns)]
    assert got.id.is_unique
    assert_same_rows(got, expected)


def test_fanout_stream_equals_batch(spark, sf001):
    eps = spark.createDataFrame([("all", True, "{}"), ("won", True, '{"won":true}'),
                                 ("tx", True, '{"campaign":"auto_quote_tx"}')], "name string, enabled boolean, rules string")
    feed, _ = split_table(sf001, "pings", "created_at")
    out = tempfile.mkdtemp(prefix="fanout-out-")
    run_to_end(feeds.start_fanout(spark, sf001, read_stream(spark, feed, "pings", 30), eps, out,
                                  os.path.join(out, "_checkpoint")))
    got = read_batches(spark, f"{out}/outbound").select("id", "endpoint").toPandas()
    t = Tables(spark, sf001)
    expected = fanout_leads(t.pings, t.bid_responses, eps).toPandas()
    assert_same_rows(got, expected)


def test_fanout_stream_shuffles_by_ping_id_only(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="fanout-in-")
    for table, rows in (("pings", "id, '555' AS phone, TIMESTAMP '2024-05-01' AS created_at"), ("bid_responses", "id, id AS ping_id, true AS won")):
        spark.range(100).selectExpr(*rows.split(", ")).write.parquet(f"{root}/{table}.parquet")
    plans = []

    def planned(df, *args):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            df.explain()
        plans.append(text.getvalue())

    monkeypatch.setattr(feeds, "write_batch", planned)
    eps = spark.createDataFrame([("all", True, "{}"), ("won", True, '{"won":true}')], "name string, enabled boolean, rules string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        run_to_end(feeds.start_fanout(spark, root, table_stream(spark, root, "pings"), eps, root, os.path.join(root, "_checkpoint")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = {key for plan in plans for key in re.findall(r"hashpartitioning\((.*?)#", plan)}
    assert plans and keys <= {"id", "ping_id", "_wid"}


def test_fanout_stream_takes_more_tasks_for_a_larger_batch(spark, monkeypatch):
    monkeypatch.setattr(feeds, "TASK_ROWS", 100, raising=False)
    largest = []
    monkeypatch.setattr(feeds, "write_batch", lambda df, *args: largest.append(
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]))
    eps = spark.createDataFrame([("all", True, "{}")], "name string, enabled boolean, rules string")
    for pings in (1_000, 8_000):
        root = tempfile.mkdtemp(prefix="fanout-in-")
        spark.range(pings).selectExpr("id", "'555' AS phone").write.parquet(f"{root}/pings.parquet")
        spark.range(pings).selectExpr("id", "id AS ping_id", "true AS won").write.parquet(f"{root}/bid_responses.parquet")
        run_to_end(feeds.start_fanout(spark, root, table_stream(spark, root, "pings"), eps, root, os.path.join(root, "_checkpoint")))
    assert len(largest) == 2 and max(largest) < 200


def test_publish_events_once_per_accepted_request(spark, sf001):
    _, files = split_table(sf001, "ping_bodies", "received_at")
    feed, out = staged(files, 2), tempfile.mkdtemp(prefix="events-out-")
    for upto in (2, len(files)):
        add_rest(feed, files[:upto], 2)
        run_to_end(feeds.start_publish_events(spark, sf001, read_stream(spark, feed, "ping_bodies", 4), out, os.path.join(out, "_checkpoint")))
    events = read_sink(spark, f"{out}/events", feeds.EVENT, "json").toPandas()
    accepted = ingest.ingest_pings_job(spark, sf001).filter("accepted").toPandas()
    assert_same_rows(events, accepted.assign(event_type="ping.received")[list(events.columns)])


def test_unanswered_pings_in_any_order(spark, sf001):
    expected = feeds.answer_status(Tables(spark, sf001).pings, Tables(spark, sf001).bid_responses).filter("reason is not null").toPandas()
    feeds_of = {}
    for seed, name in enumerate(("pings", "bid_responses")):
        _, files = split_table(sf001, name, "created_at", late_share=0.3, seed=seed)
        random.Random(seed).shuffle(files)
        feeds_of[name] = files, staged(files, 30)
    out = tempfile.mkdtemp(prefix="unanswered-out-")
    for _ in range(2):
        streams = [read_stream(spark, feed, name, 40) for name, (_, feed) in feeds_of.items()]
        run_to_end(feeds.start_unanswered(*streams, out, os.path.join(out, "_checkpoint")))
        for files, feed in feeds_of.values():
            add_rest(feed, files, 30)
    assert_same_rows(feeds.read_unanswered(spark, out).toPandas(), expected)


def test_streams_without_rows_have_empty_results(spark):
    nowhere = os.path.join(tempfile.mkdtemp(prefix="nothing-"), "out")
    for result in (feeds.read_ingested, feeds.read_latest_windows, feeds.read_latest_days, feeds.read_unanswered):
        assert result(spark, nowhere).count() == 0


def test_sms_batch_stream_texts_each_phone_once_per_window(spark, sf001):
    feed, _ = split_table(sf001, "pings", "created_at", late_share=0.0)
    out = tempfile.mkdtemp(prefix="smsb-out-")
    run_to_end(feeds.start_sms_batches(spark, sf001, read_stream(spark, feed, "pings", 30), out,
                                       os.path.join(out, "_checkpoint")))
    contacts = read_batches(spark, f"{out}/contact_history").toPandas().sort_values("contacted_at")
    assert len(contacts) > 0
    for _, g in contacts.groupby("phone"):
        gaps = g.contacted_at.diff().dropna()
        assert (gaps > pd.Timedelta(days=30)).all()


def test_live_lead_store_equals_batch(spark, sf001):
    feed, _ = split_table(sf001, "ping_bodies", "received_at")
    out = tempfile.mkdtemp(prefix="live-out-")
    run_to_end(feeds.start_mid_term(spark, sf001, read_stream(spark, feed, "ping_bodies", 5), out,
                                    os.path.join(out, "_checkpoint")))
    got = read_batches(spark, f"{out}/mid_term").drop("batch").toPandas()
    t = Tables(spark, sf001)
    raw = t.ping_bodies
    batch = feeds.store_leads(ingest.ingest_pings(raw, t.publisher_rtb_mappings)
                              .withColumn("received_date", F.to_date("received_at")), raw, t).toPandas()
    cols = ["id", "request_id", "phone", "zip", "publisher_id", "campaign", "vertical", "line_type",
            "requires_enrichment", "received_at"]
    assert got.request_id.is_unique
    assert_same_rows(got[cols], batch[cols])
    responses = read_batches(spark, f"{out}/responses").toPandas()
    assert len(responses) == responses.id.nunique() == responses.ping_id.nunique() == len(got)
    assert set(responses.bid_status) == {"unconfigured"}


def test_late_rows_go_to_quarantine(spark, sf001):
    feed, files = split_table(sf001, "ping_bodies", "received_at", late_share=0.2, seed=9)
    out = tempfile.mkdtemp(prefix="late-out-")
    run_to_end(feeds.start_late_quarantine(read_stream(spark, feed, "ping_bodies", 1), out,
                                           os.path.join(out, "_checkpoint"), lateness_seconds=3600))
    late = read_batches(spark, f"{out}/quarantine").toPandas()
    passed = read_batches(spark, f"{out}/passed").toPandas()
    # One file per batch, in order: a row is late when it is over an hour older than the newest earlier row.
    newest, expect_late = None, set()
    for path in files:
        part = pd.read_parquet(path)
        if newest is not None:
            cut = newest - pd.Timedelta(hours=1)
            expect_late |= set(part.loc[part.received_at < cut, "request_id"])
        m = part.received_at.max()
        newest = m if newest is None else max(newest, m)
    assert set(late.request_id) == expect_late
    assert len(late) + len(passed) == sum(len(pd.read_parquet(p)) for p in files)


def test_earlier_postbacks_are_sought_in_the_parts_of_the_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    ids = spark.range(0, 1_000_000, 1000).withColumnRenamed("id", "postback_id").withColumn("id_part", feeds.id_part())
    write_batch(ids, log, 0, ["id_part"])
    batch = spark.createDataFrame([(250_000,), (250_001,)], "postback_id long").withColumn("id_part", feeds.id_part())
    fresh = feeds._not_seen(batch, spark, [log], 1, "postback_id", "id_part")
    assert [r.postback_id for r in fresh.collect()] == [250_001]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "id_part" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_repeats_are_sought_among_the_dates_of_the_batch(spark, tmp_path):
    sink = str(tmp_path / "pings")
    write_batch(spark.range(9).selectExpr("id as request_id", "date_add(date'2024-05-01', cast(id % 3 as int)) as received_date"),
                sink, 0, ["received_date"])
    batch = spark.range(3, 12).selectExpr("id as request_id", "date'2024-05-02' as received_date")
    fresh = feeds._not_seen(batch, spark, [sink], 1, "request_id", "received_date")
    assert sorted(r.request_id for r in fresh.collect()) == [3, 5, 6, 8, 9, 10, 11]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "received_date" in scan.split("PartitionFilters: [")[1].split("]")[0]
