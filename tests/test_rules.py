"""Rules that only odd input shows: JSON bodies, reruns, failing tables and long requests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from leadframe.functions.payloads import with_json
from leadframe.plans import decisions, ingest, nightly
from leadframe.plans.ingest import ingest_sms_requests
from leadframe.sources import sinks
from leadframe.sources.tables import Tables


def test_only_whole_json_objects_count(spark):
    # Bodies made up for the test.
    bodies = {'{"phone": "1"}': True, '\n {"phone": "1"} \n': True, "{'phone': '1'}": False, '{"phone": "1"} trailing': False, "": False, "[1]": False,
              '{"phone": "1"}{}': False, '{"phone": "1"} junk }': False, '{"phone": "1"}, {"phone": "2"}': False, '{"phone": "1"}] junk }': False,
              '{"phone": "1"},0] }': False, '{"phone": "1", "a": {"b": [1, {}]}}': True, "{}": True, '{"phone": "1"': False, None: False}
    rows = with_json(spark.createDataFrame([(b,) for b in bodies], "body string"), "body", ["phone"]).collect()
    assert {r.body: r["_j_ok"] for r in rows} == bodies


def test_every_parser_refuses_what_is_not_one_object(spark):
    """Answers and bodies made up for the test."""
    good = '{"phone": "5551234567", "spine_id": "s", "bidAmount": 2, "domains": {"phone": {"status": "found", "data": {"type": "VoIP"}}}}'
    texts = [good, good + "{}", good + " junk }", good.replace('"', "'")]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    identity = ingest.parse_identity(rows.select(F.col("id").alias("request_id"), F.col("text").alias("identity_answer")))
    assert {r.request_id: (r.found, r.spine_id) for r in identity.collect()} == {0: (True, "s"), 1: (False, None), 2: (False, None), 3: (False, None)}
    bids = ingest.parse_bids(rows.select("id", F.col("id").alias("ping_id"), F.col("text").alias("raw_response")))
    assert {r.id: r.parsed_status for r in bids.collect()} == {0: "bid", 1: "no_bid", 2: "no_bid", 3: "no_bid"}
    postbacks = ingest.ingest_postbacks(rows.selectExpr("id postback_id", "'application/json' content_type", "text body", "null query_string", "now() received_at"))
    assert {r.postback_id: r.reject_reason for r in postbacks.collect()} == {0: None, 1: "phone_missing", 2: "phone_missing", 3: "phone_missing"}
    replays = ingest.replay_routes(rows.selectExpr("id", "text raw_payload", "'p' phone", "'z' zip", "'q' publisher_id", "'s' subid", "'c' campaign", "'i' ip"))
    assert {r.id: r.body_source for r in replays.collect()} == {0: "original", 1: "rebuilt", 2: "rebuilt", 3: "rebuilt"}


def test_every_record_of_a_long_sms_request_is_read(spark):
    body = json.dumps({"records": [{"phone": f"555{i:07d}", "campaign": "c"} for i in range(450)]})
    assert ingest_sms_requests(spark.createDataFrame([(1, body)], "request_id long, body string")).count() == 450


def test_json_batches_keep_microseconds(spark, tmp_path):
    rows = spark.sql("select 1 as id, timestamp'2024-05-01 10:00:00.123456' as at")
    sinks.write_batch(rows, str(tmp_path / "events"), 1, fmt="json")
    read = sinks.read_batches(spark, str(tmp_path / "events"), "id int, at timestamp", "json")
    assert read.select(F.unix_micros("at") % 1000000).first()[0] == 123456


def test_partitioned_write_of_no_rows_has_no_files(spark, tmp_path):
    rows = spark.range(3).withColumn("day", F.lit("x"))
    sinks.write_batch(rows.limit(0), str(tmp_path / "t"), 1, ["day"])
    assert not sinks.has_files(spark, str(tmp_path / "t"))
    sinks.write_batch(rows, str(tmp_path / "t"), 2, ["day"])
    assert sinks.has_files(spark, str(tmp_path / "t"))


def test_rerun_of_an_sms_batch_texts_the_same_phones(spark, sf0001, tmp_path):
    def texted() -> set[str]:
        decisions.run_sms_batch(spark, sf0001, str(tmp_path), as_of="2024-06-01 00:00:00", run_id="7", limit=20)
        return {r.phone for r in sinks.read_batches(spark, f"{tmp_path}/contact_history").collect()}

    first = texted()
    assert first and texted() == first


def test_unreadable_responses_stop_only_the_rollups_that_need_them(spark, sf0001, tmp_path, monkeypatch):
    def unreadable(self):
        raise OSError("made up for the test")

    monkeypatch.setattr(Tables, "bid_responses", property(unreadable), raising=False)
    found = {r.job: r.ok for r in nightly.run_nightly(spark, sf0001, str(tmp_path)).collect()}
    assert [job for job, ok in found.items() if ok] == ["outcome_delta"]
