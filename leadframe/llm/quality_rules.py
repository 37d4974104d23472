"""Quality rules for documents, applied as a cascade that stops at the first failure.

Every document gets its base counts. Those that pass the base limits go through the rules, and
the order of the rules decides how much work that is: each task measures the time and the
rejections of every rule on its first documents, then asks the rule with most rejections per
second first. The order changes the time only, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table
from leadframe.llm.words import AS_WRITTEN, WHITE_SPACE, Words, shingle_hashes, text_slices

# Documents that each task measures all rules on.
SAMPLE_DOCUMENTS = 200
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Document:
    """One text as its UTF-8 bytes, its words' hashes and its base counts."""

    data: np.ndarray
    words: np.ndarray
    n_lines: int  # with a word
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def many_symbols(d: Document) -> bool:
    return 10 * d.n_symbols > d.n_words


def odd_word_length(d: Document) -> bool:
    return not 2 * d.n_words <= d.word_chars <= 15 * d.n_words


def repeated_lines(d: Document) -> bool:
    return 2 * d.n_dup_lines > d.n_lines


def mostly_capitals(d: Document) -> bool:
    return 2 * np.count_nonzero(_CAPITAL[d.data]) > np.count_nonzero(_LETTER[d.data])


def few_letters(d: Document) -> bool:
    return 2 * np.count_nonzero(_LETTER[d.data]) < len(d.data)


def one_word_prevails(d: Document) -> bool:
    return 4 * np.unique(d.words, return_counts=True)[1].max() > d.n_words


def says_little(d: Document) -> bool:
    """The text shrinks to less than a tenth, so most of it repeats the rest."""
    return 10 * len(zlib.compress(d.data.tobytes(), 1)) < len(d.data)


RULES = (many_symbols, odd_word_length, repeated_lines, mostly_capitals, few_letters, one_word_prevails, says_little)


class Cascade:
    """Rules asked in the order of their rejections per second; a document that fails one isn't shown to the rest."""

    def __init__(self, rules: Sequence[Callable[[Document], bool]] = RULES, sample: int = SAMPLE_DOCUMENTS,
                 clock: Callable[[], float] = time.perf_counter):
        self.rules, self.sample, self.clock = list(rules), sample, clock
        self.seen, self.seconds, self.rejected = 0, dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)

    def rejects(self, document: Document) -> bool:
        if self.seen >= self.sample:
            return any(rule(document) for rule in self.rules)
        failed = [self._measure(rule, document) for rule in self.rules]
        self.seen += 1
        if self.seen == self.sample:
            self.rules.sort(key=lambda rule: self.rejected[rule] / max(self.seconds[rule], 1e-9), reverse=True)
        return any(failed)

    def _measure(self, rule: Callable[[Document], bool], document: Document) -> bool:
        start = self.clock()
        failed = bool(rule(document))
        self.seconds[rule] += self.clock() - start
        self.rejected[rule] += failed
        return failed


def _own(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows, as they are spread over all 64 bits and rows are few."""
    return hashes + row.astype(np.uint64)


def _repeated_words(words: Words, row: np.ndarray) -> np.ndarray:
    """Marks the words that stand in a window which their text has twice or more."""
    marked = np.zeros(len(row), bool)
    if len(row) >= WINDOW:
        inside = np.flatnonzero(row[WINDOW - 1 :] == row[: len(row) - WINDOW + 1])
        keys = _own(shingle_hashes(words.hashes, WINDOW)[inside], row[inside])
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        for first in (inside[order[same]], inside[order[same + 1]]):
            for i in range(WINDOW):
                marked[first + i] = True
    return marked


def documents(texts: pa.Array) -> Iterator[Document]:
    """Every text with its base counts; words are case-sensitive, and a null text is empty."""
    for _, data, rows in text_slices(texts):
        words, n = Words(data, rows, WHITE_SPACE, AS_WRITTEN), len(rows) - 1
        row = np.repeat(np.arange(n), np.diff(words.rows))
        per_row = lambda flags: np.add.reduceat(flags, rows[:-1], dtype=np.int64)

        # Lines end at a line feed, or at the blank that follows each text.
        last = np.zeros(len(data), bool)
        last[rows[1:] - 1] = True
        ends = np.flatnonzero(last | (data == 10))
        starts = np.append(0, ends[:-1] + 1)
        full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        line_row = (np.searchsorted(rows, starts, "right") - 1)[full]
        first = np.unique(_own(words.range_hashes(starts[full], ends[full]), line_row), return_index=True)[1]
        n_lines = np.bincount(line_row, minlength=n)

        counts = np.column_stack([
            n_lines, np.diff(words.rows), per_row(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)), per_row(_SYMBOL[data]),
            n_lines - np.bincount(line_row[first], minlength=n), np.bincount(row[_repeated_words(words, row)], minlength=n)])
        for i, values in enumerate(counts.tolist()):
            yield Document(data[rows[i] : rows[i + 1] - 1], words.hashes[words.rows[i] : words.rows[i + 1]], *values)


def check_quality(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the base counts, base_failed and kept.

    ``docs`` has doc_id and text; other columns are ignored. Counts: n_words; word_chars (code
    points in words); n_symbols (signs of markup and code); n_dup_lines (lines with a word that
    equal an earlier one); n_repeat_words (words in windows of three that come twice or more).
    base_failed: fewer than 50 words, or more than half of them repeated. Null and empty texts have
    no words and fail; repeated rows are checked as often as they occur; an empty table gives no rows.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade()
        for batch in batches:
            rows = []
            for d in documents(batch.column(1)):
                failed = d.n_words < LEAST_WORDS or 100 * d.n_repeat_words > MOST_REPEATED_PERCENT * d.n_words
                rows.append((*(getattr(d, name) for name in _COUNTS), failed, not failed and not cascade.rejects(d)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows))], ["doc_id", *_COUNTS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        check, f"doc_id long, {', '.join(f'{name} long' for name in _COUNTS)}, base_failed boolean, kept boolean")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The counts and verdicts of all ``documents``."""
    return check_quality(read_table(spark, root, "documents"))
