"""The audit of filters against applying them one by one, in every order."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import permutations

import pytest

from leadframe.llm import filter_audit
from tests.llm.conftest import TEXTS


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_neighbour_swaps_visit_every_order_once(n):
    order = list(range(n))
    seen = {tuple(order)}
    for i in filter_audit.neighbour_swaps(n):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.add(tuple(order))
    assert len(seen) == math.factorial(n) == len(filter_audit.neighbour_swaps(n)) + 1


def fails(text: str, earlier: bool) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    """Applies the filters in turn; docs are (doc_id, text, source)."""
    rows = []
    for doc_id, text, source in docs:
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in docs)
        rows.append((source or "", fails(text or "", earlier), labels.get(doc_id, (None, None))))
    expected, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                out, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                shapley[part, f] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(r[1][f] for r in mine) - len(out), sum(r[1][f] and sum(r[1].values()) == 1 for r in mine),
                    sum(r[2][0] == 1 for r in out), sum(r[2][1] == 1 for r in out))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_audit_equals_filters_applied_in_turn(spark, tmp_path):
    """Odd texts, missing sources and ids, and repeated rows; all made up for the test."""
    texts = list(TEXTS.values()) + ["a | b", " ".join(f"w{i}" for i in range(250)), "A|B " * 300, "SAME", "SAME", " ".join(["x", "y"] * 150)]
    docs = [(i, t, ["s", "", None, "u"][i % 4]) for i, t in enumerate(texts)]
    docs += [(None, "SAME", "s"), (3, texts[3], "s"), (50, " ".join(f"w{i}" for i in range(250)), "u"), (51, TEXTS[8], "s")]
    labels = {i: (i % 2, None if i % 5 == 0 else i % 3 % 2) for i in range(0, 52) if i % 7}
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = filter_audit.filter_audit_job(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = found.collect()
    assert len(rows) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == plain_audit(docs, labels)


def test_empty_tables(spark, no_docs):
    failures = filter_audit.document_failures(no_docs.selectExpr("*", "'s' as source", "'p' as part", "'f' as first"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_filters(failures, "ABCDE", ["good"]).count() == 0
