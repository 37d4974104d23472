"""Toxicity scores of whole texts by a factorization machine over hashed terms.

Besides a weight, each term has a short vector, and the product of two terms' vectors is the
weight of their meeting in one text: an insult next to the name of a group says more than
the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table, saved
from leadframe.llm.terms import TermRows, collect_rows, telling_terms

# Labelled documents that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
MOST_TERMS = 4096
# Frequent terms that say little alone, but may in a pair.
PAIR_TERMS = 512
FACTORS = 8
THRESHOLD = 0.7


@dataclass
class FactorizationMachine:
    """P(label 1) = sigmoid(sum of weights + sum over pairs of terms of their factors' product)."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @staticmethod
    def fit(rows: TermRows, labels: np.ndarray, terms: np.ndarray, epochs: int = 30, batch: int = 128,
            rate: float = 0.1, decay: float = 1e-4, seed: int = 11) -> FactorizationMachine:
        """Logistic loss by AdaGrad; both labels weigh the same in total, up to a factor of four per row."""
        draw = np.random.default_rng(seed)
        weights, factors = np.zeros(len(terms) + 1), draw.normal(0, 0.02, (len(terms) + 1, FACTORS))
        factors[0] = 0  # the constant meets no term
        model = FactorizationMachine(terms, weights, factors)
        seen_w, seen_f = np.full(weights.shape, 1e-6), np.full(factors.shape, 1e-6)
        importance = np.where(labels == 1, min(4.0, max(1.0, (labels == 0).sum() / max(1, (labels == 1).sum()))), 1.0)
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                part = rows.take(chosen)
                slope = (model.probability(part) - labels[chosen]) * importance[chosen] / len(chosen)
                sizes = np.diff(np.append(part.starts, len(part.places)))
                own = factors[part.places] * part.values[:, None]
                per_entry = np.repeat(slope, sizes) * part.values
                others = np.repeat(part.sums(own), sizes, axis=0) - own
                for values, seen, gradient in ((weights, seen_w, per_entry), (factors, seen_f, per_entry[:, None] * others)):
                    total = np.zeros_like(values)
                    np.add.at(total, part.places, gradient)
                    touched = np.unique(part.places)
                    step = total[touched] + decay * values[touched]
                    seen[touched] += step**2
                    values[touched] -= rate * step / np.sqrt(seen[touched])
                factors[0] = 0
        return model

    def probability(self, rows: TermRows) -> np.ndarray:
        own = self.factors[rows.places] * rows.values[:, None]
        pairs = (rows.sums(own) ** 2 - rows.sums(own**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(rows.sums(self.weights[rows.places] * rows.values) + pairs, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """text and label of up to ``most`` documents; ``labels`` has doc_id and label. The choice depends on doc_id only."""
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("long").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled-sample")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks; null labels are left out."""
    sample = labelled_sample(docs, labels)
    terms = telling_terms(sample, MOST_TERMS, PAIR_TERMS)
    return FactorizationMachine.fit(*collect_rows(sample, terms), terms)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id, score: one row per document, from 0 to 1.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty texts get the
    score of a text without telling terms; repeated rows are scored as often as they occur;
    an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability(rows) for rows in TermRows.of(batch.column(1), model.terms)]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_job(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Scores of all ``documents`` by a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
