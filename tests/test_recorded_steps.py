"""What the jobs leave in the tables: every step that a job takes besides the rows it returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadframe.plans import admin, decisions, ingest, postbacks, storage
from leadframe.sources.store import TableStore


@pytest.fixture
def store(spark, sf0001, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), sf0001)


def counts(store: TableStore, *names: str) -> list[int]:
    return [store.read(name).count() if store.exists(name) else 0 for name in names]


def test_ingest_appends_accepted_requests_and_quarantines_the_rest(store):
    before = counts(store, "pings")[0]
    rows = ingest.record_pings(store, store.read("ping_bodies"))
    accepted = rows.filter("accepted").count()
    after = [before + accepted, rows.count() - accepted]
    assert counts(store, "pings", "ping_quarantine") == after
    assert store.read("ping_quarantine").filter("reason is null").count() == 0
    ingest.record_pings(store, store.read("ping_bodies"))
    assert counts(store, "pings", "ping_quarantine") == after


def test_postback_ingest_keeps_accepted_and_rejected_ones_apart(store):
    rows = ingest.record_ingested_postbacks(store)
    rejected = rows.filter("reject_reason is not null").count()
    ingest.record_ingested_postbacks(store)
    assert counts(store, "accepted_postbacks", "postback_quarantine") == [rows.count() - rejected, rejected]


def test_decisions_set_states_and_append_triggers_contacts_and_outbox(store):
    leads, triggers, contacts = counts(store, "mid_term", "sequence_triggers", "contact_history")
    rtb = {r.id: r.next_state for r in decisions.record_rtb(store).collect()}
    assert {r.id: r.seq_state for r in store.read("mid_term").collect()} == rtb
    sent = decisions.record_sms(store).filter("sms_action = 'campaignkit_trigger'").count()
    assert counts(store, "mid_term", "sequence_triggers", "contact_history", "outbox") == [leads, triggers + 2 * leads, contacts + sent, sent]
    new = store.read("sequence_triggers").filter("triggered_at = timestamp'2024-06-01 00:00:00'")
    assert {(r.flow, r["count"]) for r in new.groupBy("flow").count().collect()} == {("rtb", leads), ("sms", leads)}


def test_sms_batch_texts_nobody_twice(store):
    triggers, contacts = counts(store, "sequence_triggers", "contact_history")
    first = decisions.record_sms_batch(store, limit=20)
    phones = first.select("phone_cc").distinct().count()
    assert counts(store, "outbox", "sequence_triggers", "contact_history") == [20, triggers + 20, contacts + phones]
    second = decisions.record_sms_batch(store, limit=20)
    assert first.join(second, "phone_cc").count() == 0
    assert [r.sent for r in store.read("sms_batches").collect()] == [20, 20]


def test_postback_job_records_everything_once(store):
    before = dict(zip(("messages", "outcome_events", "list_contacts"), counts(store, "messages", "outcome_events", "list_contacts")))
    staged = postbacks.record_postbacks(store)
    enrolled = staged.filter("final_action = 'enrolled'")
    log = store.read("postback_log")
    assert log.count() == staged.count() and log.filter("size(stages_run) = 0").count() == 0
    assert store.read("messages").count() == before["messages"] + enrolled.count()
    assert store.read("outcome_events").filter("outcome_type = 'call_connected'").count() == staged.count()
    lists = store.read("list_contacts").join(enrolled.selectExpr("phone", "cast(enroll_list_id as string) list_id").distinct(), ["phone", "list_id"])
    assert {r.enroll_status for r in lists.collect()} == {"enrolled"}
    names = ["postback_log", "postback_quarantine", "messages", "outcome_events", "list_contacts"]
    after = counts(store, *names)
    assert postbacks.record_postbacks(store).count() == 0 and counts(store, *names) == after
    assert postbacks.record_missing_outcomes(store).count() == 0


def test_wins_are_set_once(store):
    before = {r.id: r.won for r in store.read("bid_responses").collect()}
    marked = postbacks.record_wins(store).collect()
    assert any(r.newly_won for r in marked) and len(marked) == len(before)
    assert all(r.won == (True if r.newly_won else before[r.id]) and (r.bid_amount is not None or not r.newly_won) for r in marked)
    assert {r.id: r.won for r in store.read("bid_responses").collect()} == {r.id: r.won for r in marked}
    assert postbacks.record_wins(store).filter("newly_won").count() == 0


def test_backfills_append_what_is_missing(store):
    leads, triggers = counts(store, "mid_term", "sequence_triggers")
    added = storage.record_backfill(store).count()
    assert [tuple(r) for r in store.read("lead_backfills").collect()] == [(leads, leads + added)]
    missing = storage.record_missing_triggers(store).count()
    assert added and missing >= added and counts(store, "mid_term", "sequence_triggers") == [leads + added, triggers + missing]
    assert storage.record_backfill(store).count() == storage.record_missing_triggers(store).count() == 0


def test_retention_clears_old_leads_and_payloads(store):
    leads = counts(store, "mid_term")[0]
    rest = storage.record_pruning(store).count()
    assert 0 < rest < leads and store.read("pruned_leads").agg(F.sum("expired")).first()[0] == leads - rest
    assert storage.record_trimming(store) == {"pings": 1, "bid_responses": 1}
    assert store.read("pings").filter("raw_payload is not null and created_at < timestamp'2024-05-02 00:00:00'").count() == 0
    assert store.read("pings").filter("raw_payload is not null").count() > 0
    assert storage.record_trimming(store) == {"pings": 0, "bid_responses": 0}


def test_admin_writes(store, spark):
    """Requests made up for the test."""
    listed = counts(store, "dnc_list")[0]
    asked = spark.createDataFrame([("(555) 000-1111",), ("12",)], "requested string")
    assert {r.outcome for r in admin.record_dnc_add(store, asked).collect()} == {"inserted", "skipped_invalid"}
    assert counts(store, "dnc_list") == [listed + 1]
    admin.record_dnc_remove(store, spark.createDataFrame([("5550001111",)], "phone string"))
    assert counts(store, "dnc_list") == [listed]
    incoming = spark.createDataFrame([("f" * 32, "p", "c")], "rtb_id string, publisher_id string, campaign string")
    mappings = counts(store, "publisher_rtb_mappings")[0]
    admin.record_mapping_sync(store, incoming)
    admin.record_mapping_sync(store, incoming)
    assert counts(store, "publisher_rtb_mappings") == [mappings + 1]
