"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leadframe.llm import exact_duplicates, near_duplicates, repeated_passages
from leadframe.llm.components import connected_components
from leadframe.llm.set_sketch import SetSketch, similarity
from leadframe.llm.terms import text_terms
from tests.llm.conftest import TEXTS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def made_up(spark):
    """Random texts with exact copies, edited copies and a common passage, made up for the test."""
    draw = random.Random(4)
    text = lambda n: [f"v{draw.randrange(3000)}" for _ in range(n)]
    common, texts = text(55), []
    for _ in range(60):
        base = text(draw.randrange(3, 200))
        texts.append(base)
        for _ in range(draw.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(copy)
        if draw.random() < 0.2:
            texts.append(text(20) + common + text(draw.randrange(40)))
    texts = {i: " ".join(t) for i, t in enumerate(texts)} | {1000 + k: t for k, t in TEXTS.items()}
    return texts, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def test_exact_duplicates(docs, no_docs, made_up):
    for texts, frame in ((TEXTS, docs), made_up):
        groups = defaultdict(list)
        for k, t in texts.items():
            groups[(t or "").translate(LOWER)].append(k)
        expected = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(frame).collect()} == expected
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0
    assert exact_duplicates.drop_exact_duplicates(docs).columns == docs.columns


def test_exact_duplicates_job_has_one_row_per_document(spark, tmp_path):
    """Rows without a doc_id and rows that share one keep their own text's hash; the texts are made up."""
    rows = [(None, "a b"), (None, "alone"), (1, "A b"), (2, "c"), (2, "c"), (2, "other"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = exact_duplicates.exact_duplicates_job(spark, str(tmp_path)).collect()
    digest = lambda t: hashlib.sha256((t or "").lower().encode()).hexdigest()
    assert sorted((r.doc_id or 0, r.text_sha256) for r in found) == sorted((k or 0, digest(t)) for k, t in rows)


def test_decisions_follow_the_row(spark):
    """Rows that share or lack a doc_id, some of them repeated; made up for the test."""
    rows = [(1, "same"), (1, "same"), (5, "u"), (5, "v"), (6, "v"), (None, "w"), (None, "w"), (None, "alone"), (7, "W"), (8, None), (9, "")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, row_id string")
    exact = exact_duplicates.drop_exact_duplicates(frame)
    assert exact.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in exact.collect()), key=str) == sorted([(1, "same"), (5, "u"), (6, "v"), (7, "W"), (9, ""), (None, "alone")], key=str)
    near = near_duplicates.drop_near_duplicates(frame).collect()
    assert sorted((r.text or "").lower() for r in near) == ["", "", "alone", "same", "u", "v", "w"]


def test_near_duplicates_equal_all_pairs(docs, no_docs, made_up):
    texts, frame = made_up
    sets = {}
    for k, t in texts.items():
        w = words(t)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in texts}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    found = near_duplicates.near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), g, g == k) for k, g in group.items()}
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_sketch_estimates_similarity_and_merges():
    draw = np.random.default_rng(3)
    both, a, b = (draw.integers(0, 2**64, n, dtype=np.uint64) for n in (600, 100, 100))
    sketch = SetSketch(1000)
    left, right = np.concatenate([both, a]), np.concatenate([both, b])
    first, second = sketch.minima(left), sketch.minima(right)
    estimate = similarity(*(sketch.registers_of(m)[None, :] for m in (first, second)), np.array([700]), np.array([700]))
    assert estimate[0] == pytest.approx(0.75, abs=0.06)
    assert np.array_equal(np.minimum(first, second), sketch.minima(np.concatenate([left, right])))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)}


def covered(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """The places of words that lie in a run of 50 words which occurs twice."""
    runs = defaultdict(list)
    for k, t in texts.items():
        w = words(t)
        for i in range(len(w) - 49):
            runs[hashlib.md5(" ".join(w[i : i + 50]).encode()).digest()].append((k, i))
    out = defaultdict(set)
    for places in runs.values():
        if len(places) > 1:
            for k, i in places:
                out[k].update(range(i, i + 50))
    return out


def test_repeated_passages_equal_brute_force_and_go(docs, no_docs, made_up):
    texts, frame = made_up
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(frame).collect():
        found[r.doc_id].update(range(r.first_word, r.last_word + 1))
    assert found == covered(texts)
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(frame).collect()}
    assert left.keys() == texts.keys()
    assert not covered(left)
    assert {w for t in texts.values() for w in words(t)} == {w for t in left.values() for w in words(t)}
    assert repeated_passages.repeated_passages(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).columns == docs.columns


def test_passages_that_reach_beyond_a_frequent_notice(spark):
    """A notice of 45 words is no passage by itself; with the ten words before it, which only two texts share, it is one."""
    draw = random.Random(8)
    text = lambda n: [f"v{draw.randrange(10**6)}" for _ in range(n)]
    notice, openings = text(45), [text(10) for _ in range(12)]
    texts = {i: " ".join(text(20) + (openings[i % 100] if i % 100 < 12 and 100 <= i < 300 else text(10)) + notice + text(30)) for i in range(400)}
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        found[r.doc_id].update(range(r.first_word, r.last_word + 1))
        assert r.removable == (r.doc_id >= 200) and r.first_id == r.doc_id - 100 * r.removable and r.occurrences == 2
    assert len(found) == 24 and found == covered(texts)


def test_passages_of_many_copies_and_many_contexts(spark):
    """One passage in 300 different texts, in two of them twice, and one text copied 200 times; all made up for the test."""
    draw = random.Random(9)
    text = lambda n: [f"v{draw.randrange(10**6)}" for _ in range(n)]
    notice, copied = text(60), text(80)
    texts = {i: text(draw.randrange(30)) + notice + text(draw.randrange(30)) + (notice if i in (7, 9) else []) for i in range(300)}
    texts = {k: " ".join(t) for k, t in (texts | {1000 + i: copied for i in range(200)}).items()}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages.repeated_passages(frame).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.doc_id].update(range(r.first_word, r.last_word + 1))
    assert found == covered(texts)
    assert {(r.first_id, r.occurrences) for r in rows} == {(0, 302), (1000, 200)}
    assert sorted(r.doc_id for r in rows if not r.removable) == [0, 1000]
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(frame).collect()}
    assert not covered(left) and left[0] == texts[0] and left[1000] == texts[1000] and left[1001] == ""


def test_passages_of_rows_that_share_or_lack_a_doc_id(spark):
    """Rows made up for the test; columns have the names that the operator uses itself."""
    draw = random.Random(10)
    notice, other = (" ".join(f"v{draw.randrange(10**6)}" for _ in range(60)) for _ in range(2))
    rows = [(1, f"first {notice}"), (1, "short"), (1, f"second {notice} end"), (2, other), (2, other), (None, f"third {notice}"), (None, None), (3, "")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, removed string, version int")
    left = repeated_passages.remove_repeated_passages(frame)
    assert left.columns == frame.columns
    texts = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    kept = {(1, f"first {notice}"), (1, f"second {notice} end")} & set(texts)
    assert len(kept) == 1
    cut = {(1, f"first {notice}"): (1, "first"), (1, f"second {notice} end"): (1, "second end")}
    expected = [r if r in kept else cut.get(r, r) for r in rows if r[0] is not None] + [(None, "third"), (None, None)]
    assert texts == sorted(expected, key=str)


def _most_memory(work) -> float:
    """MB that ``work`` holds at most."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_block_of_similar_classes_is_compared_in_little_memory():
    hashes = np.sort(np.random.default_rng(5).integers(0, 1 << 62, 300).astype(np.uint64))
    sizes = 50 + np.arange(2000) % 250
    # Each set holds all smaller ones, so sizes alone tell how similar two sets are.
    block = pd.DataFrame({"node": np.arange(2000), "label": sizes // 10, "shingles": [hashes[:n].tobytes() for n in sizes]})
    found = []
    assert _most_memory(lambda: found.append(near_duplicates._links_in_block(75)(block))) < 80
    each = np.unique(sizes)
    expected = {(a // 10, b // 10) for a in each for b in each if a // 10 < b // 10 and 100 * a >= 75 * b}
    assert len(found[0]) == len(expected) and set(zip(found[0]["a"], found[0]["b"])) == expected


def test_terms_of_many_texts_take_little_memory():
    texts = pa.array(["It was a bright cold day in April and the clocks were striking. " * 50] * 1000)
    assert _most_memory(lambda: [None for _ in text_terms(texts)]) < 60
