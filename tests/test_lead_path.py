"""The whole ping path against a plain-Python reading of its rules, and its records."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from leadframe.plans import ingest, lead_path
from leadframe.settings import VERTICALS
from leadframe.sources.store import TableStore
from leadframe.sources.tables import Tables, table_path


def expected_outcomes(spark, root: str) -> dict:
    """Walks each phone's stored requests in order; ingest and identity have tests of their own."""
    t = Tables(spark, root)
    requests = ingest.ingest_pings(t.ping_bodies, t.publisher_rtb_mappings).toPandas()
    passes = {r.request_id: r.identity_pass for r in ingest.parse_identity(t.ping_bodies).collect()}
    maps = pd.read_parquet(table_path(root, "category_mappings"))
    keys = maps[maps.enabled].sort_values("category_key").groupby("campaign").first()
    pings = pd.read_parquet(table_path(root, "pings"))
    contacts = pd.read_parquet(table_path(root, "contact_history"))
    known_zip = set(pings[pings.zip.notna()].phone)
    times = defaultdict(list)
    for r in contacts[contacts.contact_type == "sms"].itertuples():
        times[r.phone].append(r.contacted_at.tz_localize(None))
    out, stored = {}, []
    for r in requests.itertuples():
        status = r.reject_reason or ("line_type_blocked" if passes.get(r.request_id) is False else
                                     "incomplete" if r.publisher_id is None or r.campaign is None else "stored")
        out[r.request_id] = (status, None, None, None, None, None)
        if status == "stored":
            stored.append(r)
            if r.zip is not None:
                known_zip.add(r.phone)
    for r in sorted(stored, key=lambda r: (r.received_at, r.request_id)):
        mapped = r.campaign in keys.index
        vertical = keys.vertical[r.campaign] if mapped and keys.vertical[r.campaign] in VERTICALS else "auto"
        if any(r.received_at - pd.Timedelta(days=30) <= x <= r.received_at for x in times[r.phone]):
            action = "sms_suppressed"
        elif not mapped:
            action = "no_category"
        else:
            action = "campaignkit_trigger"
            times[r.phone].append(r.received_at)
        key = keys.category_key[r.campaign] if action == "campaignkit_trigger" else None
        out[r.request_id] = ("stored", r.phone, vertical, "ringba_direct" if r.phone in known_zip else "top_of_funnel", action, key)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_request_gets_its_outcome_and_a_second_run_changes_nothing(spark, tmp_path, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    store = TableStore(spark, str(tmp_path / "store"), root)
    before = {name: store.read(name).count() for name in ("pings", "mid_term", "sequence_triggers", "contact_history")}
    requests = store.read("ping_bodies")
    found = lead_path.process_pings(store, requests)
    assert found.columns == lead_path.OUTCOME_COLUMNS
    outcomes = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert outcomes == expected_outcomes(spark, root)

    tally = Counter(o[0] for o in outcomes.values())
    sends = sum(o[4] == "campaignkit_trigger" for o in outcomes.values())
    assert sends and tally["stored"] < len(outcomes)

    def grown() -> dict:
        tables = TableStore(spark, str(tmp_path / "store"), root)
        return {name: tables.read(name).count() - before.get(name, 0) for name in (*before, "outbox", "ping_quarantine", "ping_outcomes")}

    expected = {"pings": tally["stored"], "mid_term": tally["stored"], "sequence_triggers": 2 * tally["stored"], "contact_history": sends,
                "outbox": sends, "ping_quarantine": len(outcomes) - tally["stored"], "ping_outcomes": len(outcomes)}
    assert grown() == expected
    assert store.read("pings").select("id").distinct().count() == before["pings"] + tally["stored"]
    assert lead_path.process_pings(TableStore(spark, str(tmp_path / "store"), root), requests).count() == 0
    assert grown() == expected


def test_a_later_run_sees_the_sends_of_an_earlier_one(spark, sf0001, tmp_path):
    """The second half of the requests, run by itself, ends as in one run over all."""
    at_once = {r.request_id: tuple(r) for r in lead_path.process_pings_job(spark, sf0001).collect()}
    requests = Tables(spark, sf0001).ping_bodies
    middle = requests.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    store = TableStore(spark, str(tmp_path), sf0001)
    halves = [requests.filter(requests.received_at < middle), requests]
    parts = [r for half in halves for r in lead_path.process_pings(store, half).collect()]
    assert len(parts) == len(at_once)
    assert all(r.sms_action == at_once[r.request_id][5] and r.status == at_once[r.request_id][1] for r in parts)


def test_store_commits_all_tables_or_none(spark, tmp_path):
    base = str(tmp_path / "store")
    spark.range(3).write.parquet(str(tmp_path / "source" / "numbers.parquet"))
    store, other = (TableStore(spark, base, str(tmp_path / "source")) for _ in range(2))
    store.commit(appended={"numbers": spark.range(3, 5), "names": spark.range(1)})
    assert store.read("numbers").count() == 5 and other.read("numbers").count() == 3
    with pytest.raises(RuntimeError, match="another writer"):
        other.commit(replaced={"numbers": spark.range(9)})
    with pytest.raises(ZeroDivisionError):
        store.commit(appended={"names": spark.range(7), "numbers": 1 / 0})
    again = TableStore(spark, base, str(tmp_path / "source"))
    assert again.read("numbers").count() == 5 and again.read("names").count() == 1 and not again.exists("other")
    again.commit(replaced={"numbers": spark.range(1)})
    assert TableStore(spark, base).read("numbers").count() == 1
