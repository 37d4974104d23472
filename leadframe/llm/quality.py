"""Quality grades of whole texts by ordinal regression with a cumulative link.

All grades share one set of weights over hashed terms, so a text has one quality on a line;
ordered thresholds on that line part the grades. This gives the expected grade, and the
probability of reaching a grade, which selection uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table
from leadframe.llm.terms import TermRows, collect_rows, telling_terms
from leadframe.llm.toxicity import labelled_sample

MOST_TERMS = 2048
# A document stays when its probability of a grade above the lowest is at least this.
KEEP_PROBABILITY = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalRegression:
    """P(grade <= k) = sigmoid(thresholds[k] - quality), quality being the sum of the terms' weights."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(rows: TermRows, grades: np.ndarray, terms: np.ndarray, epochs: int = 30, batch: int = 128,
            rate: float = 0.1, decay: float = 1e-4, seed: int = 13) -> OrdinalRegression:
        """Maximum likelihood by AdaGrad. Grades are 0, 1, ...; the thresholds start at the grades' shares.

        The first threshold and the logarithms of the gaps are fitted, so thresholds stay in order, and
        those around a rare grade can come close without steep gradients.
        """
        draw = np.random.default_rng(seed)
        shares = np.cumsum(np.bincount(grades, minlength=2) + 1.0)
        shares = shares[:-1] / shares[-1]
        weights, thresholds = np.zeros(len(terms) + 1), np.log(shares / (1 - shares))
        model = OrdinalRegression(terms, weights, thresholds)
        spacing = np.append(thresholds[:1], np.log(np.diff(thresholds)))
        seen, seen_spacing = np.full(weights.shape, 1e-6), np.full(spacing.shape, 1e-2)
        for _ in range(epochs):
            order = draw.permutation(len(grades))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                part, grade = rows.take(chosen), grades[chosen]
                below = model.at_most(part)
                n = np.arange(len(chosen))
                upper, lower = below[n, grade + 1], below[n, grade]
                likelihood = np.maximum(upper - lower, 1e-9)
                sizes = np.diff(np.append(part.starts, len(part.places)))
                step = np.zeros_like(weights)
                np.add.at(step, part.places, np.repeat((1 - upper - lower) / len(chosen), sizes) * part.values)
                touched = np.unique(part.places[part.places > 0])  # the thresholds take the place of a constant
                step = step[touched] + decay * weights[touched]
                seen[touched] += step**2
                weights[touched] -= rate * step / np.sqrt(seen[touched])

                step = np.zeros(len(thresholds) + 2)
                np.add.at(step, grade + 1, -upper * (1 - upper) / likelihood / len(chosen))
                np.add.at(step, grade, lower * (1 - lower) / likelihood / len(chosen))
                step = np.cumsum(step[-2:0:-1])[::-1] * np.append(1.0, np.exp(spacing[1:]))
                seen_spacing += step**2
                spacing -= rate * step / np.sqrt(seen_spacing)
                thresholds[:] = np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))
        return model

    def at_most(self, rows: TermRows) -> np.ndarray:
        """P(grade < k) for k = 0 .. number of grades, one row per text."""
        quality = rows.sums(self.weights[rows.places] * rows.values)
        inner = _sigmoid(self.thresholds[None, :] - quality[:, None])
        return np.hstack([np.zeros((len(quality), 1)), inner, np.ones((len(quality), 1))])


def fit_quality(docs: DataFrame, grades: DataFrame) -> OrdinalRegression:
    """Fit on the texts of ``docs`` (doc_id, text) that ``grades`` (doc_id, label from 0 on) rates; null grades are left out."""
    sample = labelled_sample(docs, grades)
    terms = telling_terms(sample, MOST_TERMS)
    return OrdinalRegression.fit(*collect_rows(sample, terms), terms)


def grade_documents(docs: DataFrame, model: OrdinalRegression, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """One row per document: doc_id, expected_grade, above_lowest (probability), kept.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty texts get the
    grade of a text without telling terms; repeated rows are graded as often as they occur;
    an empty table gives no rows.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below = [model.at_most(rows) for rows in TermRows.of(batch.column(1), model.terms)]
            if below:
                above = 1 - np.concatenate(below)[:, 1:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= keep_probability)],
                    ["doc_id", "expected_grade", "above_lowest", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade, "doc_id long, expected_grade double, above_lowest double, kept boolean")


def rated_documents(labels: DataFrame) -> DataFrame:
    """doc_id, label: grade 0 for low quality, 1 for good but toxic, 2 for good and clean texts; null without both marks."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & F.col("toxic").isNotNull(), 2 - F.col("toxic"))
    return labels.select("doc_id", grade.alias("label"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Grades of all ``documents``."""
    docs = read_table(spark, root, "documents")
    return grade_documents(docs, fit_quality(docs, rated_documents(read_table(spark, root, "labels"))))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text most likely has the lowest grade."""
    model = fit_quality(docs, rated_documents(labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below = [model.at_most(rows) for rows in TermRows.of(batch.column(batch.schema.get_field_index("text")), model.terms)]
            if below:
                yield batch.filter(pa.array(1 - np.concatenate(below)[:, 1] >= KEEP_PROBABILITY))

    return docs.mapInArrow(keep, docs.schema)
