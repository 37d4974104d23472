"""Stage traces, call outcomes, permanent opt-outs and category sync against plain readings of their rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadframe.plans import admin, postbacks
from leadframe.sources.store import TableStore
from leadframe.sources.tables import Tables, table_path

STAGE_TABLE = [(3, "nobody_knows", True), (1, "duplicate_in_list_check", True), (2, "phone_type_check", False), (4, "dnc_check", True),
               (5, "list_enroll", True)]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_traces_follow_the_stage_table(spark, root):
    t = Tables(spark, root)
    context = postbacks.postback_context(t.postbacks, t.pings, t.mid_term, t.dnc_list, t.category_mappings, t.list_contacts).checkpoint()
    table = spark.createDataFrame(STAGE_TABLE, "step_order int, stage_key string, enabled boolean")
    expected = {}
    for r in context.collect():
        steps, action = [], "completed"
        for order, key, enabled in sorted(STAGE_TABLE):
            fails = {"duplicate_in_list_check": r.already_in_list, "dnc_check": r.dnc_hit, "list_enroll": False}.get(key)
            steps.append((order, key, "skip" if not enabled or fails is None else "fail" if fails else "pass"))
            if steps[-1][2] == "fail":
                action = f"rejected_{key}"
                break
            if steps[-1][1:] == ("list_enroll", "pass"):
                action = "enrolled"
        expected |= {(r.postback_id, *s): action for s in steps}
    found = postbacks.postback_traces(context, table).collect()
    assert {(r.postback_id, r.step_order, r.stage_key, r.result): r.final_action for r in found} == expected
    assert len(found) == len(expected) and all(r.reason for r in found)
    assert {r.result for r in found} == {"pass", "fail", "skip"}
    reasons = {r.stage_key: r.reason for r in found if r.result == "fail"}
    assert reasons["dnc_check"].startswith("do-not-contact entry: ") and " in list " in reasons["duplicate_in_list_check"]


def test_traces_without_stages_or_without_a_pass(spark, sf0001):
    t = Tables(spark, sf0001)
    context = postbacks.postback_context(t.postbacks, t.pings, t.mid_term, t.dnc_list, t.category_mappings, t.list_contacts)
    table = spark.createDataFrame([(1, "nobody_knows", True)], "step_order int, stage_key string, enabled boolean")
    assert postbacks.postback_traces(context, table.limit(0)).count() == 0
    assert {(r.result, r.final_action) for r in postbacks.postback_traces(context, table).collect()} == {("skip", "completed")}


def test_call_outcomes_are_recorded_once(spark, root, tmp_path):
    store = TableStore(spark, str(tmp_path), root)
    before = store.read("outcome_events").count()
    found = {r.postback_id: r for r in postbacks.record_call_outcomes(store).collect()}
    t = Tables(spark, root)
    linked = {r.postback_id: (r.ping_id, r.mts_id) for r in postbacks.resolve_postback_job(spark, root).collect()}
    sales = {r.postback_id: r for r in postbacks.accepted_postbacks(t.postbacks).collect()}
    leads = {r.id: (r.campaign, r.vertical) for r in t.mid_term.collect()}
    assert found.keys() == sales.keys()
    for k, r in found.items():
        s, lead = sales[k], leads.get(linked[k][1], (None, None))
        assert tuple(r) == (k, s.phone, *linked[k], s.campaign or lead[0], s.vertical or lead[1], s.call_id, "call", "call_connected",
                            s.bid_amount, s.call_duration, "ringba", s.received_at)
    again = TableStore(spark, str(tmp_path), root)
    assert again.read("outcome_events").count() == before + len(found)
    assert postbacks.record_call_outcomes(again).count() == 0
    events = again.read("outcome_events").filter("outcome_type = 'call_connected'")
    assert events.count() == len(found) == events.select("id").distinct().count()


def plain_opt_outs(root: str) -> dict:
    tables = {n: pd.read_parquet(table_path(root, n)) for n in ("list_contacts", "messages", "outcome_events", "dnc_list")}
    lists, messages, outcomes, dnc = tables.values()
    stopped = messages.response_body.fillna("").str.strip().str.lower() == "stop"
    phones = [*lists[lists.enroll_status == "opted_out"].phone, *messages[(messages.status == "opted_out") | stopped].phone,
              *outcomes[outcomes.outcome_type == "opted_out"].phone]
    entries = defaultdict(list)
    for r in dnc.itertuples():
        entries[r.phone].append(r.expires_at)
    out = {}
    for phone in ("".join(c for c in p if c in "0123456789")[-10:] for p in phones):
        if len(phone) == 10:
            out[phone] = "inserted" if phone not in entries else "unchanged" if any(pd.isna(e) for e in entries[phone]) else "made_permanent"
    return out


def test_opt_outs_end_on_the_list_for_good(spark, root, tmp_path):
    store = TableStore(spark, str(tmp_path), root)
    dnc = store.read("dnc_list").toPandas()
    found = {r.phone: r.outcome for r in admin.opt_outs_to_dnc(store).collect()}
    assert found == plain_opt_outs(root) and set(found.values()) == {"inserted", "unchanged", "made_permanent"}
    again = TableStore(spark, str(tmp_path), root)
    after = again.read("dnc_list").toPandas().set_index("id")
    inserted = {p for p, o in found.items() if o == "inserted"}
    assert len(after) == len(dnc) + len(inserted)
    fresh = after[~after.index.isin(dnc.id)]
    assert set(fresh.phone) == inserted and set(fresh.source) == {"opt_out"} and fresh.expires_at.isna().all()
    for r in dnc.itertuples():
        now = after.loc[r.id]
        lifted = found.get(r.phone) == "made_permanent"
        assert (now.phone, now.source) == (r.phone, r.source)
        assert pd.isna(now.expires_at) if lifted or pd.isna(r.expires_at) else now.expires_at == r.expires_at
    assert {r.outcome for r in admin.opt_outs_to_dnc(again).collect()} == {"unchanged"}


def test_category_sync(spark, tmp_path):
    """Rows made up for the test: two mappings with one key, entries that share a key, and entries that lack a field."""
    at = F.to_timestamp(F.lit("2024-01-01 00:00:00"))
    columns = "id long, campaign string, vertical string, category_name string, category_key string, list_id string, enabled boolean"
    old = [(1, "c", "auto", "Old", "k", "7", True), (2, "c", "home", "Copy", "k", None, False), (3, "C", "auto", "Other", "k", "9", True)]
    spark.createDataFrame(old, columns).withColumns({"created_at": at, "updated_at": at}).write.parquet(str(tmp_path / "source" / "category_mappings.parquet"))
    incoming = spark.createDataFrame(
        [(1, "c", "k", "health", "First", True), (2, "c", "k", "solar", "Last", None), (3, "n", "x", "auto", "New", False),
         (4, "n", "x", "auto", "Newer", False), (5, "n", "y", "", "No vertical", True), (6, None, "y", "auto", None, True)],
        "position int, campaign string, category_key string, vertical string, category_name string, enabled boolean")
    store = TableStore(spark, str(tmp_path / "store"), str(tmp_path / "source"))
    now = F.to_timestamp(F.lit("2024-06-01 00:00:00"))
    rows = admin.sync_categories(store, incoming, "position", now).collect()
    assert sorted((r.campaign, r.category_key, r.vertical, r.category_name, r.list_id, r.enabled, r.created_at.month, r.updated_at.month) for r in rows if r.id in (1, 2, 3)) == [
        ("C", "k", "auto", "Other", "9", True, 1, 1), ("c", "k", "solar", "Last", None, True, 1, 6), ("c", "k", "solar", "Last", None, True, 1, 6)]
    new = [r for r in rows if r.id not in (1, 2, 3)]
    assert [(r.campaign, r.category_key, r.category_name, r.enabled, r.created_at.month) for r in new] == [("n", "x", "Newer", False, 6)]
    assert new[0].id is not None
    assert sorted(r.lacking for r in store.read("rejected_categories").collect()) == ["campaign, category_name", "vertical"]
    again = TableStore(spark, str(tmp_path / "store"), str(tmp_path / "source"))
    assert admin.sync_categories(again, incoming, "position", now).count() == len(rows)
