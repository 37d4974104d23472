"""Erasure of phones against a plain search of every table."""

from __future__ import annotations

import json
import os
import re
from urllib.parse import parse_qsl

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadframe.plans import erasure, lead_path
from leadframe.sources.store import TableStore
from leadframe.sources.tables import table_path

BY_PHONE = ["pings", "mid_term", "sequence_triggers", "contact_history", "list_contacts", "messages", "outcome_events"]


def named_phone(values: dict, names: list[str]) -> str | None:
    raw = next((str(values[n]) for n in names if values.get(n) is not None), "")
    digits = re.sub("[^0-9]", "", raw)
    return digits[-10:] if len(digits) >= 10 else None


def text_holds(text: str | None, is_json: bool, names: list[str], phones: set) -> bool:
    if not is_json:
        return named_phone(dict(reversed(parse_qsl(text or "", keep_blank_values=True))), names) in phones
    try:
        values = json.loads(text or "")
        assert isinstance(values, dict)
    except (ValueError, AssertionError):
        return any(p in (text or "") for p in phones)
    return named_phone(values, names) in phones


def plain_search(root: str) -> set:
    tables = {n: pd.read_parquet(table_path(root, n)) for n in [*BY_PHONE, "dnc_list", "bid_responses", "ping_bodies", "postbacks"]}
    dnc = tables["dnc_list"]
    phones = set(dnc[(dnc.source == "opt_out") & dnc.expires_at.isna()].phone)
    out = {(n, int(i)) for n in BY_PHONE for i in tables[n][tables[n].phone.isin(phones)].iloc[:, 0]}
    pings = {i for n, i in out if n == "pings"}
    out |= {("bid_responses", r.id) for r in tables["bid_responses"].itertuples() if r.ping_id in pings}
    out |= {("ping_bodies", r.request_id) for r in tables["ping_bodies"].itertuples() if text_holds(r.body, True, ["phone", "CID"], phones)}
    for r in tables["postbacks"].itertuples():
        text = r.body if isinstance(r.body, str) else r.query_string
        if text_holds(text, "application/json" in (r.content_type or ""), ["phone", "CID", "caller_id"], phones):
            out.add(("postbacks", r.postback_id))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_erasure_finds_every_row_once_and_leaves_the_rest(spark, tmp_path, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    store = TableStore(spark, str(tmp_path / "store"), root)
    phones = erasure.opted_out_for_good(store.read("dnc_list"))
    found = [tuple(r) for r in erasure.erase_phones(store, phones).collect()]
    expected = plain_search(root)
    assert len(found) == len(set(found)) and set(found) == expected
    assert {t for t, _ in expected} >= {*BY_PHONE, "bid_responses", "ping_bodies", "postbacks"}
    again = TableStore(spark, str(tmp_path / "store"), root)
    for name in [*BY_PHONE, "bid_responses", "ping_bodies", "postbacks", "dnc_list"]:
        before = pd.read_parquet(table_path(root, name))
        gone = {i for t, i in expected if t == name}
        rows = again.read(name)
        assert sorted(r[0] for r in rows.select(rows.columns[0]).collect()) == sorted(before[~before.iloc[:, 0].isin(gone)].iloc[:, 0])
    assert erasure.erase_phones(again, phones).count() == 0


def test_only_files_with_such_rows_are_written_anew(spark, tmp_path):
    """Two files per table, one of them untouched; rows made up for the test."""
    root = tmp_path / "source"
    for part in (0, 1):
        rows = spark.range(part * 10, part * 10 + 10).select("id", F.format_string("555000%04d", "id").alias("phone"))
        rows.coalesce(1).write.mode("append").parquet(str(root / "pings.parquet"))
    store = TableStore(spark, str(tmp_path / "store"), str(root))
    erased = erasure.erase_phones(store, spark.createDataFrame([("5550000003",), (None,)], "phone string"))
    assert [tuple(r) for r in erased.collect()] == [("pings", 3)]
    assert store.read("pings").count() == 19
    files = {r[0] for r in store.read("pings").select(F.col("_metadata.file_path")).distinct().collect()}
    assert sum("/source/" in f for f in files) == 1
    assert spark.read.parquet(*[f for f in files if "/store/" in f]).count() == 9


def test_digits_inside_broken_text(spark):
    texts = {"x15551234567y": ["1555123456", "5551234567"], "555-123-4567": [], "": []}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", erasure.digit_windows(F.col("t")).alias("w")).collect()
    assert {r.t: r.w for r in rows} == texts


def test_what_the_ping_path_recorded_is_erased_too(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path), sf0001)
    sent = lead_path.process_pings(store, store.read("ping_bodies")).filter("sms_action = 'campaignkit_trigger'").select("phone").limit(1)
    phone = sent.first()[0]
    erased = {r.tbl for r in erasure.erase_phones(store, spark.createDataFrame([(phone,)], "phone string")).collect()}
    assert erased >= {"pings", "mid_term", "sequence_triggers", "contact_history", "outbox", "ping_outcomes", "ping_bodies"}
    assert store.read("outbox").filter(F.col("phone_cc").endswith(phone)).count() == 0
