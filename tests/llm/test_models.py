"""Toxicity, quality, vector search and the pipeline: held-out accuracy, recall and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from leadframe.llm import quality, toxicity, vector_search
from leadframe.llm.terms import TermRows


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts. Grade 0 is full of signs; a text is toxic when an insult meets a group, not by either alone."""
    draw, rows = random.Random(6), []
    for i in range(1200):
        text = [f"word{draw.randrange(200)}" for _ in range(draw.randrange(20, 60))]
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        text += ["insult"] * insult + ["group"] * group
        grade = draw.randrange(3)
        text += [["$$$ %%%", "plain", "splendid"][grade]] * 3
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group), grade))
    rows += [(5000, None, None, None), (5001, "", None, 1), (5001, "", 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, grade int")


def test_pairs_of_terms_decide_toxicity(labelled, no_docs):
    model = toxicity.fit_toxicity(labelled, labelled.where("doc_id % 3 > 0").selectExpr("doc_id", "toxic label"))
    scores = toxicity.score_toxicity(labelled, model)
    assert scores.count() == labelled.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    held_out = scores.join(labelled, "doc_id").where("doc_id % 3 = 0 and doc_id < 5000").toPandas()
    assert ((held_out["score"] >= 0.5) == (held_out["toxic"] == 1)).mean() > 0.95
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_terms_that_say_nothing_alone_decide_together(spark):
    """Made-up texts: each of two words is as frequent in toxic texts as in others; only their meeting tells."""
    draw, rows = random.Random(7), []
    for i in range(2400):
        first, second = draw.random() < 0.5, draw.random() < 0.5
        text = [f"word{draw.randrange(200)}" for _ in range(10)] + ["scorn"] * first + ["people"] * second
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(first == second)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(frame, frame.where("doc_id % 3 > 0"))
    held_out = toxicity.score_toxicity(frame, model).join(frame, "doc_id").where("doc_id % 3 = 0").toPandas()
    assert ((held_out["score"] >= 0.5) == (held_out["label"] == 1)).mean() > 0.9


def test_factorization_machine_equals_a_plain_sum_over_pairs():
    draw = np.random.default_rng(2)
    model = toxicity.FactorizationMachine(np.arange(5), draw.normal(size=6), draw.normal(size=(6, 3)))
    model.factors[0] = 0
    rows = TermRows(np.array([0, 3]), np.array([0, 2, 5, 0, 1, 2, 4]), np.array([1, 1.5, 2, 1, 1, 0.5, 3]))
    for found, entries in zip(model.probability(rows), ([(0, 1), (2, 1.5), (5, 2)], [(0, 1), (1, 1), (2, 0.5), (4, 3)])):
        total = sum(model.weights[p] * v for p, v in entries)
        total += sum(model.factors[p] @ model.factors[q] * v * w for i, (p, v) in enumerate(entries) for q, w in entries[:i])
        assert found == pytest.approx(1 / (1 + np.exp(-total)))


def test_a_rare_middle_grade_keeps_its_share():
    """Grades made up for the test: one of 200 texts is in the middle, and no term tells."""
    draw = np.random.default_rng(4)
    grades = draw.choice([0, 1, 2], 6000, p=[0.5, 0.005, 0.495])
    rows = TermRows(np.arange(6000), np.zeros(6000, np.int64), np.ones(6000))
    model = quality.OrdinalRegression.fit(rows, grades, np.zeros(0, np.int64))
    below = model.at_most(rows.take(np.arange(1)))[0]
    assert np.diff(below) == pytest.approx(np.bincount(grades) / 6000, rel=0.2, abs=0.002)


def test_quality_orders_the_grades(labelled, docs, no_docs):
    model = quality.fit_quality(labelled, labelled.where("doc_id % 3 > 0").selectExpr("doc_id", "grade label"))
    assert (np.diff(model.thresholds) >= 0).all()
    graded = quality.grade_documents(labelled, model)
    held_out = graded.join(labelled, "doc_id").where("doc_id % 3 = 0 and doc_id < 5000").toPandas()
    assert (held_out["expected_grade"].round() == held_out["grade"]).mean() > 0.95
    assert (held_out["kept"] == (held_out["grade"] > 0)).mean() > 0.97
    assert quality.grade_documents(docs, model).count() == docs.count()
    assert quality.grade_documents(no_docs, model).count() == 0


def test_vector_search_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(8)
    values = draw.normal(size=(3000, 16))
    values[100:160] = values[100]
    vectors = {i: v.tolist() for i, v in enumerate(values)}
    odd = {9001: None, 9002: [0.0] * 16, 9003: [float("nan")] * 16, 9004: [None] * 16, 9005: [float("inf")] * 16}
    frame = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    queries = frame.where("vec_id % 100 = 0 or vec_id > 9000")

    def expected(q: int) -> list[int]:
        scores = values @ values[q]
        return [i for i in np.lexsort((np.arange(3000), -scores.round(9))).tolist() if i != q][:20]

    exact = vector_search.nearest_neighbours(frame, queries, margin=float("inf")).toPandas().sort_values(["query_id", "rank"])
    found = vector_search.nearest_neighbours(frame, queries).toPandas()
    assert set(exact["query_id"]) == set(range(0, 3000, 100))
    hits = 0
    for q, rows in exact.groupby("query_id"):
        assert sorted(rows["vec_id"]) == sorted(expected(q))
        hits += len(set(found[found["query_id"] == q]["vec_id"]) & set(expected(q)))
    assert hits >= 0.9 * 20 * 30
    assert vector_search.nearest_neighbours(frame.limit(0), queries).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert 0.6 * before < docs.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).select("doc_id").distinct().count() == docs.count()
