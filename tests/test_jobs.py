"""Job-level laws and order-dependent rules over the sf0.01 tables."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from leadframe.operators.merge import merge
from leadframe.plans import daily_parts, decisions, nightly, postbacks, rollups, sequencing, storage
from leadframe.plans.ingest import ingest_postbacks
from leadframe.sources.sinks import VersionedTable, read_batches
from leadframe.sources.tables import Tables, table_path
from tests.frames import assert_same_rows


def test_dedup_ttl_matches_sequential_fold(spark, sf001):
    got = sequencing.dedup_ttl_job(spark, sf001).toPandas().set_index("id")["is_dup"]
    p = pd.read_parquet(table_path(sf001, "pings"))
    p["zk"] = p["zip"].fillna("null")
    expect = {}
    for _, g in p.sort_values(["created_at", "id"]).groupby(["phone", "zk"], sort=False):
        last = None
        for r in g.itertuples():
            if last is not None and (r.created_at - last).total_seconds() < 60:
                expect[r.id] = True
            else:
                expect[r.id] = False
                last = r.created_at
    assert got.to_dict() == expect


def test_sms_suppression_matches_sequential_fold(spark, sf001):
    got = sequencing.sms_suppression_job(spark, sf001).toPandas().set_index("id")["sms_action"]
    p = pd.read_parquet(table_path(sf001, "pings")).sort_values(["phone", "created_at", "id"])
    c = pd.read_parquet(table_path(sf001, "contact_history"))
    c = c[c.contact_type == "sms"]
    m = pd.read_parquet(table_path(sf001, "category_mappings"))
    cats = set(m[m.enabled].campaign)
    contacts = {k: list(g.contacted_at) for k, g in c.groupby("phone")}
    w = pd.Timedelta(days=30)
    expect = {}
    for phone, g in p.groupby("phone"):
        sends = []
        for r in g.itertuples():
            t = r.created_at
            if any(t - w <= x <= t for x in contacts.get(phone, []) + sends):
                expect[r.id] = "sms_suppressed"
            elif r.campaign not in cats:
                expect[r.id] = "no_category"
            else:
                expect[r.id] = "campaignkit_trigger"
                sends.append(t)
    assert got.to_dict() == expect


def test_resolve_postback_latest_ping(spark, sf001):
    got = postbacks.resolve_postback_job(spark, sf001).toPandas()
    pb = ingest_postbacks(Tables(spark, sf001).postbacks).filter("reject_reason is null").toPandas()
    pings = pd.read_parquet(table_path(sf001, "pings")).sort_values(["created_at", "id"])
    mid = pd.read_parquet(table_path(sf001, "mid_term"))
    mts = mid[mid.ping_id.notna()].groupby("ping_id")["id"].min().to_dict()
    rows = []
    for r in pb.itertuples():
        cand = pings[pings.phone == r.phone]
        if r.campaign is not None:
            cand = cand[cand.campaign == r.campaign]
        if len(cand):
            last = cand.iloc[-1]
            rows.append((r.postback_id, r.phone, int(last.id), mts.get(last.id), last.publisher_id))
        else:
            rows.append((r.postback_id, r.phone, None, None, None))
    expected = pd.DataFrame(rows, columns=["postback_id", "phone", "ping_id", "mts_id", "ping_publisher_id"])
    assert_same_rows(got, expected)


def test_backfill_twice_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    first = storage.backfill_mid_term(t.pings, t.bid_responses, t.mid_term, t.category_mappings)
    grown = t.mid_term.unionByName(storage.as_lead_rows(first))
    assert first.count() > 0
    assert storage.backfill_mid_term(t.pings, t.bid_responses, grown, t.category_mappings).count() == 0
    trig = storage.backfill_triggers(t.mid_term, t.sequence_triggers)
    added = trig.select(F.lit(None).cast("long").alias("id"), "mts_id", "ping_id", "phone", "vertical", "campaign",
                        "flow", "action")
    grown_t = t.sequence_triggers.unionByName(added, allowMissingColumns=True)
    assert storage.backfill_triggers(t.mid_term, grown_t).count() == 0


def test_prune_and_trim_laws(spark, sf001):
    t = Tables(spark, sf001)
    kept, removed = storage.prune_mid_term(t.mid_term)
    total = t.mid_term.count()
    assert kept.count() + sum(r["expired"] for r in removed.collect()) == total
    kept2, _ = storage.prune_mid_term(kept)
    assert kept2.count() == kept.count()
    once = storage.trim_column(t.pings, "raw_payload")
    twice = storage.trim_column(once, "raw_payload")
    assert once.exceptAll(twice).count() == 0


def test_outcome_delta_second_run_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    pb = ingest_postbacks(t.postbacks)
    first = postbacks.outcome_delta(t.sequence_triggers, pb, None)
    assert first.count() == first.select("source", "source_key").distinct().count()
    assert postbacks.outcome_delta(t.sequence_triggers, pb, first).count() == 0


def test_enroll_contacts_twice_equals_once(spark, sf001):
    t = Tables(spark, sf001)
    ctx = postbacks.postback_context(t.postbacks, t.pings, t.mid_term, t.dnc_list, t.category_mappings,
                                     t.list_contacts)
    staged = postbacks.reenroll_stages(ctx).persist()
    once = postbacks.enroll_contacts(staged, t.list_contacts).persist()
    twice = postbacks.enroll_contacts(staged, once)
    cols = ["phone", "list_id", "enroll_status", "enrolled_at", "message_count", "id"]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert once.count() == once.select("phone", "list_id").distinct().count()


def test_stage_outcomes_are_consistent(spark, sf001):
    staged = postbacks.run_reenroll_stages_job(spark, sf001).toPandas()
    for r in staged.itertuples():
        if r.final_action == "enrolled":
            assert list(r.stages_run)[-1] == "list_enroll" and r.enroll_list_id is not None
        else:
            assert r.final_action == "rejected_" + list(r.stages_run)[-1] and pd.isna(r.enroll_list_id)


def test_sms_batch_second_run_texts_nobody_twice(spark, sf001):
    store = tempfile.mkdtemp(prefix="sms-batch-")
    first = decisions.run_sms_batch(spark, sf001, store, as_of="2024-06-01 00:00:00", run_id="1")
    assert first["sent"] == 500
    decisions.run_sms_batch(spark, sf001, store, as_of="2024-06-01 00:00:00", run_id="2")
    outbox = read_batches(spark, f"{store}/outbox")
    sent = outbox.join(Tables(spark, sf001).pings.select(F.col("id").alias("ping_id"), "phone"), "ping_id")
    per_phone = sent.groupBy("phone").agg(F.countDistinct("batch").alias("runs"))
    assert per_phone.filter("runs > 1").count() == 0


def test_nightly_rollups_rerun_leaves_same_tables(spark, sf0001):
    store = tempfile.mkdtemp(prefix="nightly-")
    first = {r["job"]: (r["ok"], r["rows_written"]) for r in nightly.run_nightly(spark, sf0001, store).collect()}
    assert all(ok for ok, _ in first.values())
    snap = {j.name: VersionedTable(spark, f"{store}/{j.name}").read().persist() for j in nightly.ROLLUPS}
    second = {r["job"]: r["rows_written"] for r in nightly.run_nightly(spark, sf0001, store).collect()}
    assert second["outcome_delta"] == 0
    for name, before in snap.items():
        after = VersionedTable(spark, f"{store}/{name}").read()
        assert before.count() == after.count()
        assert before.exceptAll(after).count() == 0


def test_merge_daily_stats_equals_full_recompute_plus_target_only(spark, sf001):
    from leadframe.plans.rollups import daily_stats

    t = Tables(spark, sf001)
    cutoff = F.col("created_at") < F.to_timestamp(F.lit("2024-05-15 00:00:00"))
    target = daily_stats(t.pings.filter(cutoff), t.bid_responses, t.category_mappings, t.contact_history)
    source = daily_stats(t.pings, t.bid_responses, t.category_mappings, t.contact_history)
    keys = ["stat_date", "vertical", "campaign", "publisher_id"]
    once = merge(target, source, keys)
    twice = merge(once, source, keys)
    assert once.exceptAll(twice).count() == 0
    target_only = target.join(source, [target[k].eqNullSafe(source[k]) for k in keys], "left_anti")
    assert once.count() == source.count() + target_only.count()


def test_prune_rewrites_only_affected_partitions(spark, sf001):
    from leadframe.sources.sinks import PartitionedTable

    base = tempfile.mkdtemp(prefix="store-")
    t = Tables(spark, sf001)
    store = PartitionedTable(spark, base, "vertical")
    # Put the expired rows of 'home' aside so that partition has none and must stay untouched.
    mid = t.mid_term.filter(~((F.col("vertical") == "home")
                             & (F.col("created_at") < F.to_timestamp(F.lit("2023-12-05 00:00:00")))))
    store.create(mid)
    before = store.manifest()
    removed = {r["vertical"]: r["expired"] for r in storage.prune_store(store).collect()}
    after = store.manifest()
    assert removed["home"] == 0
    assert after["home"] == before["home"]
    assert all(after[v] != before[v] for v in ("auto", "health", "medicare") if removed[v] > 0)
    kept, _ = storage.prune_mid_term(mid)
    assert store.read().exceptAll(kept).count() == 0 and kept.exceptAll(store.read()).count() == 0
    storage.prune_store(store)
    assert store.manifest() == after


def test_trim_rewrites_only_days_with_payloads(spark, sf001):
    from leadframe.sources.sinks import PartitionedTable

    base = tempfile.mkdtemp(prefix="trim-")
    pings = Tables(spark, sf001).pings.withColumn("day", F.to_date("created_at"))
    store = PartitionedTable(spark, base, "day")
    store.create(pings)
    first = storage.trim_store(store, "raw_payload")
    assert first > 0
    expected = storage.trim_column(pings, "raw_payload")
    assert store.read().exceptAll(expected.select(*store.read().columns)).count() == 0
    assert storage.trim_store(store, "raw_payload") == 0


def test_run_decisions_records_and_reruns_in_place(spark, sf001):
    store = tempfile.mkdtemp(prefix="decisions-")
    first = decisions.run_decisions(spark, sf001, store, run_id="7")
    trig = read_batches(spark, f"{store}/sequence_triggers")
    assert trig.count() == 2 * first["leads"]
    assert read_batches(spark, f"{store}/contact_history").count() == first["sms_sent"]
    decisions.run_decisions(spark, sf001, store, run_id="7")
    assert read_batches(spark, f"{store}/sequence_triggers").count() == 2 * first["leads"]
    assert read_batches(spark, f"{store}/outbox").count() == first["sms_sent"]


def test_run_postbacks_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="postbacks-")
    first = postbacks.run_postbacks(spark, sf001, store, run_id="1")
    counts = {n: read_batches(spark, f"{store}/{n}").count() for n in ("postback_log", "messages", "outcome_events")}
    assert counts["messages"] == first.get("enrolled", 0)
    contacts_v1 = VersionedTable(spark, f"{store}/list_contacts").read().persist()
    postbacks.run_postbacks(spark, sf001, store, run_id="1")
    again = {n: read_batches(spark, f"{store}/{n}").count() for n in ("postback_log", "messages", "outcome_events")}
    assert again == counts
    postbacks.run_postbacks(spark, sf001, store, run_id="2")
    for n, c in counts.items():
        assert read_batches(spark, f"{store}/{n}").count() == c
    contacts_v3 = VersionedTable(spark, f"{store}/list_contacts").read()
    assert contacts_v1.exceptAll(contacts_v3).count() == 0


def test_postback_evidence_matches_plain_reading(spark, sf001):
    pb = ingest_postbacks(Tables(spark, sf001).postbacks).filter("reject_reason is null").toPandas()
    maps = pd.read_parquet(table_path(sf001, "category_mappings"))
    first = maps[maps.enabled].sort_values("category_key").groupby("campaign").first()
    dnc = pd.read_parquet(table_path(sf001, "dnc_list"))
    now = pd.Timestamp("2024-06-01", tz="UTC")
    active = dnc[dnc.expires_at.isna() | (dnc.expires_at > now)].set_index("phone")
    lc = pd.read_parquet(table_path(sf001, "list_contacts"))
    inlist = lc[lc.enroll_status.isin(["pending", "enrolled", "active"])].set_index(["phone", "list_id"])
    cat = postbacks.resolve_category_job(spark, sf001).toPandas().set_index("postback_id")
    hit = postbacks.dnc_check_job(spark, sf001).toPandas().set_index("postback_id")
    dup = postbacks.duplicate_check_job(spark, sf001).toPandas().set_index("postback_id")
    for r in pb.itertuples():
        row = first.loc[r.campaign] if r.campaign in first.index else None
        key = None if row is None else row.category_key
        assert cat.loc[r.postback_id, "category_key"] == key or (key is None and pd.isna(cat.loc[r.postback_id,
                                                                                                  "category_key"]))
        assert bool(hit.loc[r.postback_id, "dnc_hit"]) == (r.phone in active.index)
        list_id = None if row is None else row.list_id
        expect_dup = list_id is not None and (r.phone, list_id) in inlist.index
        assert bool(dup.loc[r.postback_id, "already_in_list"]) == expect_dup


def test_daily_funnel_totals_match_tables(spark, sf001):
    from leadframe.plans import reports

    f = reports.daily_funnel_job(spark, sf001).toPandas()
    t = Tables(spark, sf001)
    assert f.day.is_unique
    assert f.stored_pings.sum() == t.pings.count()
    assert f.requests.sum() == t.ping_bodies.select("request_id").distinct().count()
    assert f.bids.sum() == t.bid_responses.filter("bid_amount is not null").count()
    assert (f.accepted <= f.requests).all()


def test_nightly_window_rerun_updates_only_recent_days(spark, sf0001):
    store = tempfile.mkdtemp(prefix="nightly-window-")
    nightly.run_nightly(spark, sf0001, store)
    full = VersionedTable(spark, f"{store}/daily_stats").read().persist()
    out = {r["job"]: r["rows_written"] for r in nightly.run_nightly(spark, sf0001, store, days=7).collect()}
    after = VersionedTable(spark, f"{store}/daily_stats").read()
    assert 0 < out["daily_stats"] < full.count()
    assert full.exceptAll(after).count() == 0 and after.count() == full.count()


def test_nights_that_read_new_days_only_end_like_a_full_run(spark, sf0001, tmp_path):
    """Three nights over growing tables, the last two reading two days; then one run over everything."""
    t = Tables(spark, sf0001)
    names = ["bid_responses", "category_mappings", "contact_history", "sequence_triggers", "postbacks"]
    ends = ["2024-05-20 05:00:00", "2024-05-23 00:00:00", "2024-06-01 00:00:00"]
    for i, end in enumerate(ends):
        root = str(tmp_path / f"night{i}")
        for name in names:
            t.get(name).write.parquet(table_path(root, name))
        t.pings.filter(F.col("created_at") < F.to_timestamp(F.lit(end))).write.parquet(table_path(root, "pings"))
        done = nightly.run_nightly(spark, root, str(tmp_path / "store"), as_of=end, days=2).collect()
        assert all(r.ok for r in done)
    nightly.run_nightly(spark, root, str(tmp_path / "full"), as_of=ends[-1])
    for job in nightly.ROLLUPS:
        step, full = (VersionedTable(spark, f"{tmp_path}/{s}/{job.name}").read().toPandas() for s in ("store", "full"))
        assert_same_rows(step, full)


def test_rollups_from_parts_equal_the_direct_ones(spark, sf001):
    t = Tables(spark, sf001)
    parts = daily_parts.daily_parts(rollups.joined_base(t.pings, t.bid_responses)).checkpoint()
    pairs = [
        (daily_parts.publisher_quality(parts, t.category_mappings), rollups.publisher_quality_job),
        (daily_parts.phone_profile(parts, t.contact_history, t.sequence_triggers), rollups.phone_profile_job),
        (daily_parts.geo_intelligence(parts), rollups.geo_intelligence_job),
        (daily_parts.lead_scores(parts, t.category_mappings), rollups.lead_scores_job),
    ]
    for found, job in pairs:
        direct = job(spark, sf001)
        assert found.dtypes == direct.dtypes
        assert_same_rows(found.toPandas(), direct.toPandas())


def test_p95_approx_rank_is_within_one_percent(spark, sf001):
    got = rollups.response_p95_approx_job(spark, sf001).toPandas()
    p = pd.read_parquet(table_path(sf001, "pings"))[["id", "publisher_id"]]
    r = pd.read_parquet(table_path(sf001, "bid_responses"))
    r = r[r.response_time_ms.notna()].merge(p, left_on="ping_id", right_on="id")
    groups = {k: g.response_time_ms.to_numpy() for k, g in r.groupby(r.publisher_id.fillna("<null>"))}
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups["<null>" if row.publisher_id is None else row.publisher_id]
        n = len(vals)
        assert row.n == n
        assert row.p95_ms in set(vals.astype(int))
        rank = int((vals <= row.p95_ms).sum())
        below = int((vals < row.p95_ms).sum())
        # With ties, any rank from the value's first to last position counts.
        assert below <= 0.96 * n and rank >= 0.94 * n
