"""Compliance, monitoring, repair and recommendation jobs: odd cases, what they write, and second runs."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadframe.plans import admin, compliance, monitoring, pages, postbacks, recommendations, rollups, storage
from leadframe.plans.ingest import accepted_postbacks
from leadframe.sources.store import TableStore
from leadframe.sources.tables import Tables, table_path


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def day(n):
    return pd.Timestamp("2024-03-01", tz="UTC") + pd.Timedelta(days=n)


def test_an_entry_that_outlives_later_ones_still_counts(spark):
    """Entries made up for the test: a long one, with two short ones inside it, and one for another phone."""
    entries = [(1, "p", 0, 100), (2, "p", 10, 20), (3, "p", 12, 15), (4, "q", 0, None), (5, "p", 200, None)]
    dnc = spark.createDataFrame([(i, p, day(a).to_pydatetime(), None if e is None else day(e).to_pydatetime()) for i, p, a, e in entries],
                                "id long, phone string, added_at timestamp, expires_at timestamp")
    times = [0, 9, 10, 13, 15, 19, 20, 99, 100, 199, 200]
    contacts = spark.createDataFrame([(t, "p", "call", day(t).to_pydatetime()) for t in times],
                                     "contact_id long, phone string, contact_type string, contacted_at timestamp")
    expected = {}
    for t in times:
        held = [a for _, p, a, e in entries if p == "p" and a <= t and (e is None or e > t)]
        if held:
            expected[t] = day(max(held))
    found = compliance.against_dnc(contacts, dnc).toPandas()
    assert dict(zip(found.contact_id, pd.to_datetime(found.since, utc=True))) == expected


def test_backtest_counts_buyers_and_ignores_what_came_later(spark, root):
    t = Tables(spark, root)
    sales = accepted_postbacks(t.postbacks)
    found = monitoring.score_backtest(t.pings, t.bid_responses, t.category_mappings, sales).toPandas()
    early = [table.filter("created_at < timestamp'2024-05-01 00:00:00'") for table in (t.pings, t.bid_responses)]
    scores = rollups.lead_scores(*early, t.category_mappings, monitoring.BACKTEST_DAY).toPandas()
    sold = sales.toPandas()
    at = pd.to_datetime(sold.received_at)
    buyers = set(sold.phone[(at >= "2024-05-01") & (at < "2024-05-31")])
    scores["bought"] = scores.phone.isin(buyers)
    whole = scores.groupby("vertical").bought.mean()
    assert len(found) == len(scores.groupby(["vertical", "tier"])) > 0
    for r in found.itertuples():
        tier = scores[(scores.vertical == r.vertical) & (scores.tier == r.tier)].bought
        assert (r.leads, r.buyers) == (len(tier), tier.sum())
        assert r.buy_rate == pytest.approx(tier.mean())
        assert pd.isna(r.lift) if whole[r.vertical] == 0 else r.lift == pytest.approx(tier.mean() / whole[r.vertical])


def test_repaired_leads_are_stored_once_and_stay(spark, root, tmp_path):
    store = TableStore(spark, str(tmp_path), root)
    before = store.read("mid_term").toPandas()
    found = storage.record_repair(store).toPandas()
    again = TableStore(spark, str(tmp_path), root)
    after = again.read("mid_term").toPandas()
    assert sorted(after.id) == sorted(before.id) == sorted(found.id)
    assert sorted(zip(after.id, after.campaign, after.vertical)) == sorted(zip(found.id, found.new_campaign, found.new_vertical))
    assert found.moved.any() and not storage.record_repair(again).filter("moved").count()


def test_route_ids_as_campaigns(spark):
    """Leads and routes made up for the test."""
    leads = spark.createDataFrame([(1, " AbC ", "home"), (2, "abd", "home"), (3, "plain", "auto"), (4, None, "auto"), (5, "other", "auto")],
                                  "id long, campaign string, vertical string")
    routes = spark.createDataFrame([("abc", "late"), ("ABC", "first"), ("abd", ""), ("abd ", None)], "rtb_id string, campaign string")
    categories = spark.createDataFrame([(2, "first", "k", "health", True), (1, "first", "k", "solar", True), (3, "plain", "k", "home", True),
                                        (4, "other", "k", "home", False)],
                                       "id long, campaign string, category_key string, vertical string, enabled boolean")
    found = {r.id: (r.new_campaign, r.new_vertical, r.moved) for r in storage.repair_leads(leads, routes, categories).collect()}
    assert found == {1: ("first", "auto", True), 2: ("abd", "home", False), 3: ("plain", "home", True), 4: (None, "auto", False),
                     5: ("other", "auto", False)}


def test_a_second_list_sync_changes_nothing(spark, root, tmp_path):
    store = TableStore(spark, str(tmp_path), root)
    columns = ["enroll_status", "message_count", "response_count", "last_message_at", "opted_out_at"]
    before = store.read("list_contacts").toPandas().set_index("id").sort_index()
    once = admin.record_list_sync(store, F.to_timestamp(F.lit("2024-06-01 00:00:00"))).toPandas().set_index("id").sort_index()
    changed = (before[columns].astype(str) != once[columns].astype(str)).any(axis=1)
    assert changed.any() and (once.updated_at[changed] == pd.Timestamp("2024-06-01")).all()
    assert (once.updated_at[~changed].astype(str) == before.updated_at[~changed].astype(str)).all()
    twice = admin.record_list_sync(TableStore(spark, str(tmp_path), root), F.to_timestamp(F.lit("2025-01-01 00:00:00"))).toPandas()
    assert twice.set_index("id").sort_index().equals(once)


def test_recommendations_are_written(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path), sf0001)
    found = recommendations.record_recommendations(store)
    stored = TableStore(spark, str(tmp_path), sf0001).read("sequence_recommendations")
    assert stored.count() == found.count() > 0
    assert stored.select("phone").distinct().count() == store.read("mid_term").select("phone").distinct().count()


def test_views_by_every_filter(spark, sf0001):
    """Each filter alone gives the rows of the unfiltered view that have its value."""
    outcomes = spark.read.parquet(table_path(sf0001, "outcome_events"))
    everything = 1_000_000
    views = [
        (lambda **f: pages.page_publisher_quality_job(spark, sf0001, min_pings=0, limit=everything, **f), ["tier", "vertical"], {}),
        (lambda **f: pages.page_phone_profile_job(spark, sf0001, limit=everything, **f), ["publisher_id", "phone", "zip"], {"publisher_id": None}),
        (lambda **f: pages.page_lead_scores_job(spark, sf0001, limit=everything, **f), ["tier", "vertical", "phone"], {"tier": None}),
        (lambda **f: pages.page_triggers_job(spark, sf0001, limit=everything, **f), ["ping_id"], {"flow": None}),
        (lambda **f: pages.page_outcomes(outcomes, limit=everything, **f), ["phone"], {}),
        (lambda **f: postbacks.page_postbacks_job(spark, sf0001, limit=everything, **f), ["final_action", "phone", "campaign"], {"final_action": None}),
    ]
    for view, columns, no_filter in views:
        whole = view(**no_filter).toPandas()
        for column in columns:
            value = whole[column].dropna().iloc[0]
            value = value.item() if hasattr(value, "item") else value
            found = view(**{**no_filter, "zip_code" if column == "zip" else column: value}).toPandas()
            assert found.astype(str).equals(whole[whole[column] == value].reset_index(drop=True).astype(found.dtypes).astype(str)), column
    second = postbacks.page_postbacks_job(spark, sf0001, None, limit=5, offset=5).toPandas()
    assert list(second.postback_id) == list(whole.postback_id[5:10])


def test_single_leads_stages_and_endpoints(spark, sf0001):
    leads = Tables(spark, sf0001).mid_term
    one = leads.first()
    assert pages.lead_by_id(leads, one.id).collect() == [one] and pages.lead_by_id(leads, -1).count() == 0
    stages = spark.createDataFrame([("b", 1, "x"), ("a", 2, "y"), ("a", 1, "z")], "macro_key string, step_order int, stage_key string")
    assert [r.stage_key for r in pages.stage_list(stages).collect()] == ["z", "y", "x"]
    assert [r.stage_key for r in pages.stage_list(stages, "a").collect()] == ["z", "y"]
    endpoints = spark.createDataFrame([("old", day(1).to_pydatetime()), ("new", day(2).to_pydatetime())], "name string, created_at timestamp")
    assert [r.name for r in pages.list_endpoints(endpoints).collect()] == ["new", "old"]
    assert [r.name for r in pages.list_endpoints(endpoints.select("name")).collect()] == ["new", "old"]
