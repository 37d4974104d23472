"""How document filters act together: what each one removes, for every order of applying them.

Documents are counted by the set of filters that they fail. A part's counts form a decision
diagram that asks one filter per level. Swapping two neighbouring levels gives the diagram of
another order without going back to the counts, and a chain of such swaps visits all orders.
In each, the path of the documents that pass everything so far shows what every step removes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table, saved

# ASCII white space, which parts words.
BLANKS = " \t\n\x0b\f\r"


def neighbour_swaps(n: int) -> list[int]:
    """Places whose swaps with the next place, one after another, visit every order of ``n`` things once.

    The last thing sweeps from end to end; the others take one step of their own chain at each turn.
    """
    if n < 2:
        return []
    chain, to_start = [], True
    for inner in [*neighbour_swaps(n - 1), None]:
        chain += range(n - 2, -1, -1) if to_start else range(n - 1)
        if inner is not None:
            chain.append(inner + to_start)
        to_start = not to_start
    return chain


class FailureDiagram:
    """Counts of documents by the filters that they fail, as an ordered decision diagram.

    A node asks one filter; its children hold the documents that pass it and those that fail.
    Every node carries the summed counts below it. Equal nodes of a level are one node, and
    node 0 stands for no documents on every level.
    """

    def __init__(self, counts: Mapping[int, tuple[int, ...]], filters: int):
        """``counts`` maps a mask (bit i: fails filter i) to counts, all of one width."""
        self.order = list(range(filters))
        self.counts = [tuple(0 for _ in next(iter(counts.values())))]
        self.children = [(0, 0)]
        self.levels: list[dict] = [{} for _ in range(filters + 1)]
        nodes = {mask: self._add(filters, tuple(c), (0, 0), tuple(c)) for mask, c in counts.items() if any(c)}
        for level in reversed(range(filters)):
            masks = {mask & ~(1 << level) for mask in nodes}
            nodes = {mask: self._node(level, nodes.get(mask, 0), nodes.get(mask | 1 << level, 0)) for mask in masks}
        self.root = nodes.get(0, 0)

    def _add(self, level: int, key: tuple, children: tuple[int, int], counts: tuple[int, ...]) -> int:
        if key not in self.levels[level]:
            self.levels[level][key] = len(self.children)
            self.children.append(children)
            self.counts.append(counts)
        return self.levels[level][key]

    def _node(self, level: int, passed: int, failed: int) -> int:
        if not passed and not failed:
            return 0
        total = tuple(a + b for a, b in zip(self.counts[passed], self.counts[failed]))
        return self._add(level, (passed, failed), (passed, failed), total)

    def swap(self, level: int) -> None:
        """Let ``level`` and the next one change places; nodes above keep pointing to the same nodes."""
        upper = self.levels[level]
        self.levels[level], self.levels[level + 1] = {}, {}
        for node in upper.values():
            (both_pass, lower_fails), (upper_fails, both_fail) = (self.children[c] for c in self.children[node])
            pair = self._node(level + 1, both_pass, upper_fails), self._node(level + 1, lower_fails, both_fail)
            self.children[node] = pair
            self.levels[level][pair] = node
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) along the path of documents that pass every filter so far."""
        node = self.root
        for which in self.order:
            node, failed = self.children[node]
            yield which, self.counts[node], self.counts[failed]


def all_orders(diagram: FailureDiagram) -> list[tuple[tuple[int, ...], list]]:
    """Every order of the filters with its steps."""
    found = [(tuple(diagram.order), list(diagram.steps()))]
    for level in neighbour_swaps(len(diagram.order)):
        diagram.swap(level)
        found.append((tuple(diagram.order), list(diagram.steps())))
    return found


def audit_filters(rows: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``rows`` has one row per document: part, a boolean column per filter (true: the document
    fails it) and boolean ``marks``; the names of filters are single letters. Null booleans count
    as false, a null part as the empty string, and repeated rows as often as they occur. An empty
    table gives no rows; other columns are ignored.

    Returns part, filter_order, step (from 1) and long counts of the part's documents: kept (after
    the step), removed (by it), redundant (fail its filter but were removed before), unique_fails
    (fail no other filter), ``<mark>_lost`` (removed by it with that mark) and shapley (what its
    filter removes, summed over all orders). Parts have n! orders of n filters, so n is small.
    """
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    sums = [F.count(F.when(F.col(m), 1)).alias(f"{m}_lost") for m in marks]
    counted = rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(F.count("*").alias("n"), *sums)
    lost = [f"{m}_lost" for m in marks]
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(part["mask"].tolist(), part[["n", *lost]].itertuples(index=False, name=None)))
        orders = all_orders(FailureDiagram(counts, len(filters)))
        fails, alone, shapley = [0] * len(filters), [0] * len(filters), [0] * len(filters)
        for order, steps in orders:
            for which, _, removed in steps:
                shapley[which] += removed[0]
            fails[order[0]], alone[order[-1]] = steps[0][2][0], steps[-1][2][0]
        return pd.DataFrame(
            [(part["part"].iloc[0], "".join(filters[f] for f in order), step, kept[0], removed[0], fails[f] - removed[0], alone[f], *removed[1:], shapley[f])
             for order, steps in orders for step, (f, kept, removed) in enumerate(steps, 1)], columns=names)

    types = {"part": "string", "filter_order": "string", "step": "int"}
    return counted.groupBy("part").applyInPandas(audit, ", ".join(f"{n} {types.get(n, 'long')}" for n in names))


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A short, B few distinct words, C many capitals, D signs of markup or code."""
    words = F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    n_words = F.when(F.btrim(text, F.lit(BLANKS)) == "", 0).otherwise(F.size(words))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, f"[{string.ascii_uppercase}]+", ""))
    return {"A": n_words < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
            "C": 100 * capitals > 2 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: part (its source), filters A to D of :func:`text_failures`, E, and the marks good and toxic.

    E fails a text that a smaller doc_id has too; a document without a doc_id has no place in that
    order and passes. ``labels`` (doc_id, quality, toxic) may lack documents or name them twice.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", F.col("source").alias("part"), text.alias("text")).select(
        "doc_id", "part", F.md5("text").alias("digest"), *(c.alias(k) for k, c in text_failures(F.col("text")).items())), "filter-failures")
    # The key of this join has the doc_id, so copies of one text don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"), "good", "toxic"))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit of five common filters over all ``documents``, per source."""
    failures = document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_filters(failures, "ABCDE", ["good", "toxic"])
