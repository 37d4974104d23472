"""Base counts against a plain reading, and the order that the cascade finds."""

from __future__ import annotations

import random
import re

import numpy as np

from leadframe.llm import quality_rules
from tests.llm.conftest import TEXTS

# Texts made up for the test: each breaks one rule.
GOOD = " ".join(f"word{i * 37 % 101}" for i in range(90))
BAD = {
    "many_symbols": " ".join(f"text{i}&&" for i in range(60)),
    "odd_word_length": " ".join(str(i % 10) if i % 7 else "é" * (i % 5 + 1) for i in range(60)),
    "repeated_lines": "\n".join(["page footer"] * 20 + [f"other{i} line{i} here{i}" for i in range(15)]),
    "mostly_capitals": " ".join(f"SHOUT{i}" for i in range(60)),
    "few_letters": " ".join(f"{i * 7919}" for i in range(60)),
    "one_word_prevails": " ".join(f"alpha beta{i} gamma{i * 3}" for i in range(40)),
    "says_little": "".join(f"{'ab' * 200}{i} " for i in range(60)),
}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, twice, lines, copies = set(), set(), set(), 0
    for w in windows:
        (twice if w in seen else seen).add(w)
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_counts_equal_a_plain_reading(spark, docs, no_docs):
    draw = random.Random(2)
    made_up = ["".join(draw.choice(["a", "b", "A", "é ", " ", "\n", "\n", "|", "a b a\n", "漢", "\x0b", "\x1c"]) for _ in range(draw.randrange(400))) for _ in range(300)]
    texts = TEXTS | {100 + i: t for i, t in enumerate([*made_up, GOOD, *BAD.values()])}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for source, expected in ((docs, TEXTS), (frame, texts)):
        found = {r.doc_id: r for r in quality_rules.check_quality(source).collect()}
        assert {k: tuple(r)[1:6] for k, r in found.items()} == {k: plain_counts(t) for k, t in expected.items()}
        for r in found.values():
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.kept and r.base_failed)
    kept = {r.doc_id: r.kept for r in quality_rules.check_quality(frame).collect()}
    first_bad = max(texts) - len(BAD) + 1
    assert kept[first_bad - 1] and not any(kept[i] for i in range(first_bad, max(texts) + 1))
    assert quality_rules.check_quality(no_docs).count() == 0


def test_each_rule_catches_its_text():
    import pyarrow as pa

    good, *bad = quality_rules.documents(pa.array([GOOD, *BAD.values()]))
    for rule, document in zip(quality_rules.RULES, bad):
        assert rule.__name__ in BAD and rule(document) and not rule(good)


def test_cascade_asks_the_best_rule_first_and_stops():
    """Costs and verdicts are made up: cheap rejects half, dear rejects all but takes 100 times as long, idle none."""
    now, asked = [0.0], []

    def rule(name, cost, rejects):
        def ask(document):
            asked.append(name)
            now[0] += cost
            return rejects(document)
        return ask

    rules = [rule("idle", 0.1, lambda d: False), rule("dear", 100, lambda d: True), rule("cheap", 1, lambda d: d % 2 == 0)]
    cascade = quality_rules.Cascade(rules, sample=10, clock=lambda: now[0])
    assert all(cascade.rejects(d) for d in range(10))
    assert asked == ["idle", "dear", "cheap"] * 10
    asked.clear()
    assert cascade.rejects(10) and asked == ["cheap"]
    asked.clear()
    assert cascade.rejects(11) and asked == ["cheap", "dear"]


def test_verdict_does_not_depend_on_the_order(spark, sf001):
    rows = quality_rules.quality_rules_job(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    rated = rows.merge(labels, on="doc_id")
    good = rated[(rated.quality == 1) & ~rated.base_failed]
    assert good.kept.mean() > 0.99 and rated[rated.quality == 0].kept.mean() < 0.05
    documents = spark.read.parquet(f"{sf001}/documents.parquet").toPandas()
    import pyarrow as pa

    plain = np.array([any(rule(d) for rule in quality_rules.RULES) if d.n_words >= 50 else True for d in quality_rules.documents(pa.array(documents.text))])
    verdict = dict(zip(documents.doc_id, ~plain))
    assert all(r.kept == (verdict[r.doc_id] and not r.base_failed) for r in rows.itertuples())
