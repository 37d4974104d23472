"""Operators on small hand-built rows: as-of running max, percentiles, latest-per-key,
merge laws, stages, fan-out rules and the TTL fold."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadframe.operators.asof import running_max
from leadframe.operators.dedup import ttl_dedup
from leadframe.operators.fanout import fanout_match
from leadframe.operators.latest import latest_by
from leadframe.operators.merge import delete_keys, merge, patch
from leadframe.operators.quantiles import exact_percentile
from leadframe.operators.stages import Stage, run_stages
from leadframe.plans.dashboard import stats_summary
from leadframe.plans.decisions import sms_targets
from leadframe.sources.sinks import VersionedTable

T0 = datetime(2024, 5, 1, tzinfo=timezone.utc)


def test_running_max_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"
        ts = T0 + timedelta(seconds=rng.randrange(0, 5 * 86400))
        val = rng.randrange(1000) if rng.random() < 0.3 else None
        rows.append((key, ts, i, val))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v long")
    for inclusive in (True, False):
        out = running_max(df, ["k"], "ts", ["ts", "id"], "v", "m", bucket_seconds=3600, inclusive=inclusive)
        got = {r["id"]: r["m"] for r in out.collect()}
        by_key = {}
        for k, ts, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
            prev = by_key.get(k)
            cur = max([x for x in (prev, v) if x is not None], default=None)
            expect = cur if inclusive else prev
            assert got[i] == expect
            by_key[k] = cur


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = [(int(g), int(v)) for g, v in zip(rng.integers(0, 4, 2000), rng.integers(0, 300, 2000))]
    df = spark.createDataFrame(vals + [(9, None)], "g int, v int")
    got = {r["g"]: r["p"] for r in exact_percentile(df, ["g"], "v", 0.95, "p").collect()}
    for g in range(4):
        xs = [v for gg, v in vals if gg == g]
        assert got[g] == pytest.approx(float(np.percentile(xs, 95)))
    assert 9 not in got


def test_latest_by_breaks_ties_on_id(spark):
    df = spark.createDataFrame([("a", T0, 1, "x"), ("a", T0, 2, "y"), ("b", T0, 5, "z")],
                               "k string, ts timestamp, id long, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["ts", "id"], ["v"]).collect()}
    assert got == {"a": "y", "b": "z"}


def _table(spark, rows):
    return spark.createDataFrame(rows, "k1 string, k2 string, a long, b string")


def test_merge_null_safe_upsert_and_idempotence(spark):
    target = _table(spark, [("x", None, 1, "old"), ("y", "1", 2, "keep")])
    source = _table(spark, [("x", None, 10, "new"), ("z", "2", 3, "ins")])
    once = merge(target, source, ["k1", "k2"])
    twice = merge(once, source, ["k1", "k2"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("x", None, 10, "new"), ("y", "1", 2, "keep"), ("z", "2", 3, "ins")]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_merge_without_null_safety_inserts_null_keys_apart(spark):
    target = _table(spark, [("x", None, 1, "old")])
    source = _table(spark, [("x", None, 10, "new")])
    assert merge(target, source, ["k1", "k2"], null_safe=False).count() == 2


def test_patch_sets_only_supplied_fields(spark):
    target = _table(spark, [("x", "1", 1, "a"), ("y", "1", 2, "b")])
    patches = spark.createDataFrame([("x", "1", None, "z"), ("q", "1", 7, None)], "k1 string, k2 string, a long, b string")
    rows = sorted(tuple(r) for r in patch(target, patches, ["k1", "k2"]).collect())
    assert rows == [("x", "1", 1, "z"), ("y", "1", 2, "b")]


def test_delete_keys_twice_equals_once(spark):
    target = _table(spark, [("x", "1", 1, "a"), ("y", "1", 2, "b")])
    keys = spark.createDataFrame([("x", "1")], "k1 string, k2 string")
    once = delete_keys(target, keys, ["k1", "k2"])
    assert [r["k1"] for r in once.collect()] == ["y"]
    assert delete_keys(once, keys, ["k1", "k2"]).count() == 1


def test_stages_stop_at_first_failure(spark):
    df = spark.createDataFrame([(1, False, False), (2, True, False), (3, False, True), (4, True, True)],
                               "id int, f1 boolean, f2 boolean")
    stages = [Stage("start", F.lit(False)), Stage("one", F.col("f1")), Stage("two", F.col("f2")),
              Stage("enroll", F.lit(False))]
    got = {r["id"]: (r["final_action"], list(r["stages_run"]))
           for r in run_stages(df, stages, success_stage="enroll").collect()}
    assert got[1] == ("enrolled", ["start", "one", "two", "enroll"])
    assert got[2] == ("rejected_one", ["start", "one"])
    assert got[3] == ("rejected_two", ["start", "one", "two"])
    assert got[4] == ("rejected_one", ["start", "one"])
    skipped = {r["id"]: r["final_action"]
               for r in run_stages(df, stages, enabled={"one": False, "enroll": False}).collect()}
    assert skipped == {1: "completed", 2: "completed", 3: "rejected_two", 4: "rejected_two"}


def test_fanout_rules_compare_types(spark):
    recs = spark.createDataFrame([(1, "c1", "60601", True), (2, "c1", None, False), (3, "true", "1", False)],
                                 "id long, campaign string, zip string, won boolean")
    eps = spark.createDataFrame([
        ("all", True, "{}"), ("c1", True, '{"campaign":"c1"}'), ("c1zip", True, '{"campaign":"c1","zip":"60601"}'),
        ("won", True, '{"won":true}'), ("text_true", True, '{"campaign":true}'), ("off", False, "{}"),
    ], "name string, enabled boolean, rules string")
    got = sorted((r["id"], r["endpoint"]) for r in fanout_match(recs, eps, "id", ["campaign", "zip", "won"]).collect())
    assert got == [(1, "all"), (1, "c1"), (1, "c1zip"), (1, "won"), (2, "all"), (2, "c1"), (3, "all")]


def test_fanout_moves_no_record_to_the_task_of_its_pair(spark):
    recs = spark.range(4000, numPartitions=4).select("id", F.lit("c1").alias("campaign"), F.spark_partition_id().alias("part"))
    eps = spark.createDataFrame([("all", True, "{}"), ("c1", True, '{"campaign":"c1"}'), ("both", True, '{"campaign":"c1","part":2}')],
                                "name string, enabled boolean, rules string")
    got = fanout_match(recs, eps, "id", ["campaign", "part"]).withColumn("task", F.spark_partition_id())
    assert {(r["endpoint"], r["task"]): r["count"] for r in got.groupBy("endpoint", "task").count().collect()} == {
        **{(name, task): 1000 for name in ("all", "c1") for task in range(4)}, ("both", 2): 1000}


def test_ttl_dedup_edges(spark):
    s = timedelta(seconds=1)
    rows = [
        (1, "p", "z", T0), (2, "p", "z", T0 + 30 * s), (3, "p", "z", T0 + 59 * s), (4, "p", "z", T0 + 60 * s),
        (5, "p", "z", T0 + 100 * s), (6, "p", "z", T0 + 119 * s), (7, "p", "z", T0 + 120 * s),
        (8, "p", "y", T0 + 30 * s), (9, "p", "z", T0 + 60 * s),
    ]
    df = spark.createDataFrame(rows, "id long, phone string, zk string, created_at timestamp")
    got = {r["id"]: r["is_dup"] for r in ttl_dedup(df, ["phone", "zk"], "created_at", "id", 60).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: True, 6: True, 7: False, 8: False, 9: True}


def test_where_optional_ignores_missing_values(spark):
    from leadframe.operators.filters import where_optional

    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, n int")
    assert where_optional(df, eq={"k": None}).count() == 3
    assert where_optional(df, eq={"k": "a"}, ge={"n": 2}).count() == 1


def test_sms_request_ingest(spark):
    from leadframe.plans.ingest import ingest_sms_requests

    # Made-up SMS requests: a single record, a long batch, and broken text.
    uid = "123e4567-e89b-12d3-a456-426614174000"
    batch = '{"records": [' + ",".join('{"CID":"+1312555%04d","campaign":"c"}' % i for i in range(205)) + "]}"
    raw = spark.createDataFrame([
        (1, '{"phone":"(312) 555-0100","campaign":"c","mts_id":"%s","ping_id":"nope"}' % uid),
        (2, batch), (3, '{"phone":"3125550101"}'), (4, "{broken"),
    ], "request_id long, body string")
    rows = ingest_sms_requests(raw).collect()
    one = [r for r in rows if r["request_id"] == 1][0]
    assert (one["phone"], one["mts_id"], one["ping_id"], one["reject_reason"]) == ("3125550100", uid, None, None)
    assert sum(r["request_id"] == 2 for r in rows) == 205
    assert [r["reject_reason"] for r in rows if r["request_id"] == 3] == ["campaign_missing"]
    assert [r["reject_reason"] for r in rows if r["request_id"] == 4] == ["invalid_json"]


def test_json_rows_keep_nulls(spark):
    from leadframe.sources.sinks import to_json_rows

    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert to_json_rows(df).collect()[0]["json"] == '{"a":1,"b":null}'


def test_ttl_dedup_of_a_key_that_never_pauses(spark):
    rng = random.Random(11)
    rows, t = [], T0
    for i in range(1500):
        # one key that never pauses a full minute, plus a quieter key
        t = t + timedelta(seconds=rng.choice([1, 5, 17, 30, 59]))
        rows.append((i, "hot", "z", t))
    for i in range(1500, 1700):
        rows.append((i, "calm", "z", T0 + timedelta(seconds=rng.randrange(0, 20000))))
    df = spark.createDataFrame(rows, "id long, phone string, zk string, created_at timestamp")
    folded = {r["id"]: r["is_dup"] for r in ttl_dedup(df, ["phone", "zk"], "created_at", "id", 60).collect()}
    assert len(folded) == len(rows)
    last = {}
    for i, k, _, ts in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        dup = k in last and (ts - last[k]).total_seconds() < 60
        assert folded[i] == dup
        if not dup:
            last[k] = ts


def test_a_commit_over_a_newer_version_fails(spark, tmp_path):
    one, other = (VersionedTable(spark, str(tmp_path / "t")) for _ in range(2))
    one.commit(spark.range(3))
    assert one.read().count() == other.read().count() == 3
    one.commit(spark.range(4))
    with pytest.raises(RuntimeError, match="another writer"):
        other.commit(spark.range(5))
    assert other.read().count() == 4
    other.commit(spark.range(5))
    assert one.read().count() == 5


def test_summary_counts_one_campaign_or_publisher(spark):
    pings = spark.createDataFrame(
        [(1, "a", "p", False, T0), (2, "a", "q", True, T0), (3, "b", "p", False, T0), (4, None, None, False, T0)],
        "id long, campaign string, publisher_id string, is_duplicate boolean, created_at timestamp")
    responses = spark.createDataFrame(
        [(9, 1, Decimal("2.5"), True, 12, "bid", T0)],
        "id long, ping_id long, bid_amount decimal(10,4), won boolean, response_time_ms int, bid_status string, created_at timestamp")

    def counts(**chosen):
        row = stats_summary(pings, responses, days=None, **chosen).first()
        return row["total_pings"], row["total_won"]

    assert counts() == (4, 1)
    assert counts(campaign="a") == (2, 1)
    assert counts(publisher_id="q") == (1, 0)
    assert counts(campaign="b", publisher_id="q") == (0, 0)


def test_sms_requests_resolve_by_ping_or_by_phone_and_campaign(spark):
    later = T0 + timedelta(hours=1)
    pings = spark.createDataFrame([(1, "5", "a", T0), (2, "5", "a", later), (3, "6", "b", T0)],
                                  "id long, phone string, campaign string, created_at timestamp")
    requests = spark.createDataFrame([(10, 1, None, None), (11, None, "5", "a"), (12, None, "5", "b"), (13, 99, "5", "a"),
                                      (14, None, None, None)],
                                     "request_id long, ping_id long, phone string, campaign string")
    mappings = spark.createDataFrame([("a", "k", "auto", "7", True)],
                                     "campaign string, category_key string, vertical string, list_id string, enabled boolean")
    got = {r["request_id"]: (r["ping_id"], r["category_key"]) for r in sms_targets(requests, pings, mappings).collect()}
    assert got == {10: (1, "k"), 11: (2, "k"), 12: (None, None), 13: (None, None), 14: (None, None)}
