"""Hashed terms of whole texts, and the choice of those that tell labels apart.

The terms of a text are its words, the words' beginnings, the signs between words, words in
capitals and words said twice. They are hashed into buckets, so no vocabulary is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadframe.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, mix, text_slices

BUCKET_BITS = 20
# Lengths of word beginnings in bytes; they show stems, whatever the ending.
BEGINNINGS = (4, 5, 6, 7, 8)
# Half the G statistic that a term needs at least; chance alone gives it to one term in 20,000.
LEAST_GAIN = 8.0
DOCUMENTS_PER_TERM = 50

_SIGNS, _CAPITALS, _TWICE = 101, 102, 103  # kinds of terms besides words (0) and beginnings (their length)


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row, term) of each slice of texts; a term comes as often as it occurs."""
    for first, data, rows in text_slices(texts):
        words = Words(data, rows, NOT_ALPHANUMERIC)
        length = words.ends - words.starts
        row = np.repeat(np.arange(len(rows) - 1), np.diff(words.rows))
        found = [(row, _buckets(words.hashes, 0))]
        for n in BEGINNINGS:
            long = np.flatnonzero(length > n)
            found.append((row[long], _buckets(words.range_hashes(words.starts[long], words.starts[long] + n), n)))
        signs = Words(data, rows, ~NOT_ALPHANUMERIC | WHITE_SPACE)
        found.append((np.repeat(np.arange(len(rows) - 1), np.diff(signs.rows)), _buckets(signs.hashes, _SIGNS)))
        capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
        twice = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
        for kind, rows_with in ((_CAPITALS, row[capitals[words.ends] - capitals[words.starts] > 2]), (_TWICE, row[twice])):
            found.append((rows_with, np.repeat(_buckets(np.zeros(1, np.uint64), kind), len(rows_with))))
        yield first, len(rows) - 1, *(np.concatenate(part) for part in zip(*found))


def telling_terms(labelled: DataFrame, most: int, frequent: int = 0) -> np.ndarray:
    """Up to ``most`` terms whose presence says most about the label, by the G statistic.

    Up to ``frequent`` further terms are the most frequent ones that say little alone: next to
    another term they may say much. There is one for every DOCUMENTS_PER_TERM documents at most, as
    fewer documents can't show which pairs matter. ``labelled`` has text and an integer label from 0 on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, _, row, term in text_terms(batch.column(0)):
                once = np.unique(row << BUCKET_BITS | term)
                keys, documents = np.unique(labels[first + (once >> BUCKET_BITS)].astype(np.int64) << BUCKET_BITS | once & (1 << BUCKET_BITS) - 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys & (1 << BUCKET_BITS) - 1), pa.array(keys >> BUCKET_BITS), pa.array(documents)], ["term", "label", "n"])

    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    total = sum(sizes.values())
    columns = {k: f"n{k}" for k in sizes}
    counts = labelled.select("text", "label").mapInArrow(count, "term long, label long, n long").groupBy("term").agg(
        F.sum("n").alias("seen"), *(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(c) for k, c in columns.items()))
    gain = F.lit(0.0)
    for k, size in sizes.items():
        with_term, without = F.col(columns[k]), size - F.col(columns[k])
        gain += F.when(with_term > 0, with_term * F.log(with_term * total / (F.col("seen") * size))).otherwise(0)
        gain += F.when(without > 0, without * F.log(without * total / ((total - F.col("seen")) * size))).otherwise(0)
    chosen = counts.where((F.col("seen") > 2) & (F.col("seen") < total)).select("term", "seen", gain.alias("gain"))
    found = chosen.where(F.col("gain") > LEAST_GAIN).orderBy(F.desc("gain"), "term").limit(most).collect()
    frequent = min(frequent, total // DOCUMENTS_PER_TERM)
    if frequent:
        found += chosen.where(F.col("gain") <= LEAST_GAIN).orderBy(F.desc("seen"), "term").limit(frequent).collect()
    return np.array([r["term"] for r in found], np.int64)


@dataclass
class TermRows:
    """Texts as sparse rows: the places of their chosen terms and values that grow with the logarithm of the counts.

    Place 0 is a constant of 1 in every row. ``starts`` has the first entry of each row.
    """

    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(texts: pa.Array, terms: np.ndarray) -> Iterator[TermRows]:
        place = np.zeros(1 << BUCKET_BITS, np.int64)
        place[terms] = np.arange(1, len(terms) + 1)
        for _, n, row, term in text_terms(texts):
            at = place[term]
            known = at > 0
            keys, counts = np.unique(np.concatenate([np.arange(n) << BUCKET_BITS, row[known] << BUCKET_BITS | at[known]]), return_counts=True)
            yield TermRows(np.searchsorted(keys, np.arange(n) << BUCKET_BITS), keys & (1 << BUCKET_BITS) - 1, 1 + np.log(counts))

    def sums(self, per_entry: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_entry, self.starts, axis=0)

    def take(self, rows: np.ndarray) -> TermRows:
        sizes = np.diff(np.append(self.starts, len(self.places)))[rows]
        starts = np.cumsum(sizes) - sizes
        entries = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return TermRows(starts, self.places[entries], self.values[entries])


def collect_rows(labelled: DataFrame, terms: np.ndarray) -> tuple[TermRows, np.ndarray]:
    """The sparse rows and labels of a bounded sample, for fitting a model on the driver."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for rows in TermRows.of(batch.column(0), terms):
                cuts = np.append(rows.starts, len(rows.places)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v)) for v in (rows.places, rows.values)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(rows.starts)), *lists], ["label", "places", "values"])
                at += len(rows.starts)

    table = labelled.select("text", F.col("label").cast("long")).mapInArrow(encode, "label long, places array<long>, values array<double>").toArrow()
    places, values = (table.column(k).combine_chunks() for k in ("places", "values"))
    return TermRows(places.offsets.to_numpy()[:-1], places.values.to_numpy(), values.values.to_numpy()), table.column("label").to_numpy()
