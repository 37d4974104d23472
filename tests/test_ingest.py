"""Ingest of raw pings, postbacks, bidder and identity answers.

Each job is checked against a plain-Python reading of the same rules over the
sf0.01 tables and the copy with NULLs and repeated rows, and against small
hand-made rows for the edge cases.
"""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from urllib.parse import parse_qsl

import pandas as pd
import pytest

from leadframe.plans import ingest
from leadframe.sources.tables import SCHEMAS, table_path
from tests.frames import assert_same_rows


def _obj(text):
    if text is None or not text.strip():
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _txt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _first(d, *names):
    for n in names:
        if d.get(n) is not None:
            return _txt(d[n])
    return None


def _digits(s):
    return re.sub(r"[^0-9]", "", s or "")


def _phone_reason(phone):
    if phone is None or phone == "":
        return "phone_missing"
    if len(_digits(phone)) < 10:
        return "phone_invalid"
    return None


def expected_ingest_pings(root):
    raw = pd.read_parquet(table_path(root, "ping_bodies")).drop_duplicates("request_id")
    maps = pd.read_parquet(table_path(root, "publisher_rtb_mappings"))
    gate = maps.sort_values("rtb_id").groupby("publisher_id")["enabled"].first().to_dict()
    out = []
    for r in raw.itertuples():
        d = _obj(r.body)
        rtb = r.route == "rtb"
        if d is None:
            out.append((r.request_id, r.route, None, None, None, None, None, None, r.received_at, False, "invalid_json"))
            continue
        phone = _first(d, "phone", "CID")
        zip_raw = _first(d, "zip", "zipcode")
        pub = _first(d, "publisher_id", "source") or (r.path_rtb_id if rtb else None)
        subid = _first(d, "subid", "source")
        campaign = _first(d, "campaign") or (r.path_rtb_id if rtb else None)
        reason = None
        if pub is not None and pub in gate and not gate[pub]:
            reason = "publisher_disabled"
        else:
            reason = _phone_reason(phone)
        zd = _digits(zip_raw)
        zip_ = zd[:5] if len(zd) >= 5 else None
        out_phone = _digits(phone)[-10:] if reason is None else phone
        out.append((r.request_id, r.route, out_phone, zip_, "publisher" if zip_ else None, pub, subid, campaign,
                    r.received_at, reason is None, reason))
    return pd.DataFrame(out, columns=ingest.INGESTED_PING_COLUMNS)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_ingest_pings_matches_plain_reading(spark, root):
    actual = ingest.ingest_pings_job(spark, root).toPandas()
    expected = expected_ingest_pings(root)
    assert_same_rows(actual, expected)


def _pairs(text):
    out = {}
    for k, v in parse_qsl(text or "", keep_blank_values=True):
        out.setdefault(k, v)
    return out


def _num(v, kind):
    if v is None or v == "":
        return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    if kind == "int":
        if d != d.to_integral_value():
            return None
        d = int(d)
        return d if d != 0 else None
    d = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return float(d) if d != 0 else None


def expected_ingest_postbacks(root):
    raw = pd.read_parquet(table_path(root, "postbacks")).drop_duplicates("postback_id")
    out = []
    for r in raw.itertuples():
        ctype = r.content_type or ""
        if "application/json" in ctype:
            d = _obj(r.body) or {}
            f = {k: _txt(v) for k, v in d.items() if v is not None}
        elif r.body is not None:
            f = _pairs(r.body)
        else:
            f = _pairs(r.query_string)
        phone = _first(f, "phone", "CID", "caller_id")
        reason = _phone_reason(phone)
        out.append((
            r.postback_id, _digits(phone)[-10:] if reason is None else phone, _first(f, "call_id", "callId"),
            f.get("campaign"), f.get("vertical"), _first(f, "zipcode", "zip"),
            _num(_first(f, "call_duration", "duration"), "int"), _num(_first(f, "bid_amount", "bidAmount"), "dec"),
            r.received_at, reason,
        ))
    return pd.DataFrame(out, columns=ingest.POSTBACK_COLUMNS)


def test_ingest_postbacks_matches_plain_reading(spark, root):
    actual = ingest.ingest_postbacks_job(spark, root).toPandas()
    assert_same_rows(actual, expected_ingest_postbacks(root), tol=1e-9)


def test_parse_bids_matches_plain_reading(spark, root):
    raw = pd.read_parquet(table_path(root, "bid_responses"))
    raw = raw[raw.raw_response.notna()]
    rows = []
    for r in raw.itertuples():
        d = _obj(r.raw_response) or {}
        amount = _first(d, "bidAmount", "bid_amount")
        try:
            amt = float(Decimal(amount).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) if amount else None
        except InvalidOperation:
            amt = None

        def pos(n):
            try:
                return d.get(n) is not None and not isinstance(d[n], bool) and float(d[n]) > 0
            except (TypeError, ValueError):
                return False

        rows.append((r.id, r.ping_id, amt, _first(d, "buyerId", "buyer_id"),
                     _first(d, "phoneNumber", "phoneNumberNoPlus", "routingNumber", "routing_number"),
                     "bid" if pos("bidAmount") or pos("bid_amount") or pos("price") else "no_bid"))
    expected = pd.DataFrame(rows, columns=["id", "ping_id", "parsed_amount", "parsed_buyer", "parsed_routing",
                                           "parsed_status"])
    assert_same_rows(ingest.parse_bids_job(spark, root).toPandas(), expected)


def test_parse_identity_matches_plain_reading(spark, root):
    raw = pd.read_parquet(table_path(root, "ping_bodies")).drop_duplicates("request_id")
    raw = raw[raw.identity_answer.notna()]
    blocked = {"landline", "voip", "invalid", "tollfree", "pager", "payphone"}
    rows = []
    for r in raw.itertuples():
        d = _obj(r.identity_answer)
        if d is None:
            rows.append((r.request_id, None, False, None, True))
            continue
        ph = ((d.get("domains") or {}).get("phone") or {})
        found = ph.get("status") == "found"
        data = ph.get("data")
        rec = data[0] if isinstance(data, list) and data else data
        rec = rec if isinstance(rec, dict) else {}
        lt = (_first(rec, "line_type", "lineType", "type") or "").lower() if found else None
        rows.append((r.request_id, _txt(d.get("spine_id")), found, lt, not (lt in blocked)))
    expected = pd.DataFrame(rows, columns=["request_id", "spine_id", "found", "line_type", "identity_pass"])
    assert_same_rows(ingest.parse_identity_job(spark, root).toPandas(), expected)


# Made-up requests for the edge cases (not real leads).
EDGE_BODIES = [
    (1, "generic", None, '{"phone":"(312) 555-0142","zip":" 60601-1234 ","publisher_id":"p_on","campaign":"c1"}'),
    (2, "rtb", "ABCDEF0123456789ABCDEF0123456789", '{"CID":"+1 312 555 0143","zipcode":"606"}'),
    (3, "generic", None, '{"phone":"","campaign":"c1"}'),
    (4, "generic", None, '{"phone":null,"CID":"3125550144"}'),
    (5, "generic", None, '{"phone":"555-12"}'),
    (6, "generic", None, '{"phone":"3125550145","publisher_id":"p_off"}'),
    (7, "generic", None, '{"phone":"3125550146"'),
    (8, "generic", None, ""),
    (9, "generic", None, '["not", "an", "object"]'),
    (9, "generic", None, '["not", "an", "object"]'),
    (10, "generic", None, '{"phone":3125550147,"zip":60601,"source":"p_on"}'),
]


@pytest.fixture
def edge_pings(spark):
    rows = [(i, route, path, body, None, None, pd.Timestamp("2024-05-01", tz="UTC").to_pydatetime())
            for i, route, path, body in EDGE_BODIES]
    raw = spark.createDataFrame(rows, SCHEMAS["ping_bodies"])
    maps = spark.createDataFrame(
        [("b" * 32, "p_off", None, None, None, True, None, None, None),
         ("a" * 32, "p_off", None, None, None, False, None, None, None),
         ("c" * 32, "p_on", None, None, None, True, None, None, None)],
        SCHEMAS["publisher_rtb_mappings"])
    return {r["request_id"]: r for r in ingest.ingest_pings(raw, maps).collect()}


def test_ingest_edge_cases(edge_pings):
    r = edge_pings
    assert len(r) == 10
    assert (r[1]["phone"], r[1]["zip"], r[1]["zip_source"], r[1]["accepted"]) == ("3125550142", "60601", "publisher",
                                                                                  True)
    assert (r[2]["phone"], r[2]["zip"], r[2]["publisher_id"], r[2]["campaign"]) == (
        "3125550143", None, "ABCDEF0123456789ABCDEF0123456789", "ABCDEF0123456789ABCDEF0123456789")
    assert r[3]["reject_reason"] == "phone_missing"
    assert r[4]["phone"] == "3125550144" and r[4]["accepted"]
    assert r[5]["reject_reason"] == "phone_invalid"
    assert r[6]["reject_reason"] == "publisher_disabled"  # smallest rtb_id of p_off is disabled
    assert r[7]["reject_reason"] == "invalid_json" and r[7]["phone"] is None
    assert r[8]["reject_reason"] == "invalid_json"
    assert r[9]["reject_reason"] == "invalid_json"
    assert (r[10]["phone"], r[10]["zip"], r[10]["subid"], r[10]["publisher_id"]) == ("3125550147", "60601", "p_on",
                                                                                     "p_on")
