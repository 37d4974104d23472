"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

1. Every text becomes the set of its five-word shingles, a fingerprint of that set and a
   sketch of it. Documents with equal sets form one class; its smallest doc_id stands for
   it from then on, so a text with very many copies costs as much as one document.
2. Runs of registers are band keys. Within a band bucket every class is compared with the
   smallest one only, so a bucket of n classes gives n - 1 pairs. The joint likelihood of
   the registers drops the clearly different pairs; full sets confirm the rest.
3. Where a bucket still holds unconnected classes, all of those are compared on full sets,
   in blocks of bounded size inside the tasks, which return only the links that they find.
4. Connected components of the links give the groups.

With 48 bands of 5 registers, two documents at the threshold of 0.75 share no band once in
about 400,000 cases, and more similar ones more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.components import connected_components
from leadframe.llm.set_sketch import SetSketch, similarity
from leadframe.llm.row_ids import with_row_ids
from leadframe.llm.storage import read_table, saved
from leadframe.llm.words import Words, mix, shingle_hashes, text_slices

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_REGISTERS = 48, 5
# Estimates have a standard error below 0.03; pairs are dropped at five times that below the threshold.
ESTIMATE_MARGIN = 0.15
# Classes of one bucket compared in one block; two blocks meet in one task.
BLOCK_CLASSES = 1000
# Shingles and classes of a block that are worked on at once, which bounds the memory of a comparison.
BLOCK_COLUMNS, BLOCK_ROWS = 1024, 256

_SKETCH = SetSketch(BANDS * BAND_REGISTERS)


def _document_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; none for a text without words."""
    for _, data, rows in text_slices(texts):
        words = Words(data, rows)
        for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
            yield np.unique(shingle_hashes(words.hashes[a:b], SHINGLE_WORDS))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, minima = [], [], [], []
        for shingles in _document_sets(batch.column(1)):
            sizes.append(len(shingles))
            first.append(shingles.sum(dtype=np.uint64))
            second.append(mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64))
            minima.append(_SKETCH.minima(shingles))
        if sizes:
            registers = [r.tobytes() for r in _SKETCH.registers_of(np.array(minima)).astype(">u2")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)), pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.tobytes() for s in _document_sets(batch.column(1))], pa.binary())], ["node", "shingles"])


def _likely(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), ">u2").reshape(batch.num_rows, -1) for k in (2, 3))
                found = similarity(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy())
                yield batch.select([0, 1]).filter(pa.array(found >= percent / 100 - ESTIMATE_MARGIN))

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return keep


def _links_in_block(percent: int):
    """Links between classes of different labels, one for each two labels."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node")
        labels = block["label"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        hashes, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = times[column] > 1  # only these can be shared
        row, column = row[common], (np.cumsum(times > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for begin in range(0, int((times > 1).sum()), BLOCK_COLUMNS):
            a, b = np.searchsorted(column, [begin, begin + BLOCK_COLUMNS])
            part = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
            part[row[a:b], column[a:b] - begin] = 1
            for top in range(0, len(sets), BLOCK_ROWS):
                shared[top : top + BLOCK_ROWS] += part[top : top + BLOCK_ROWS] @ part.T
        links = []
        for top in range(0, len(sets), BLOCK_ROWS):
            rows = slice(top, top + BLOCK_ROWS)
            both = shared[rows].astype(np.int64)
            union = sizes[rows, None] + sizes[None, :] - both
            i, j = np.nonzero((100 * both >= percent * union) & (labels[rows, None] < labels[None, :]))
            links.append(pd.DataFrame({"a": labels[rows][i], "b": labels[j]}).drop_duplicates())
        return pd.concat(links).drop_duplicates()

    return compare


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are linked when
    100 * shared shingles >= percent * shingles of either. Words are lower-cased (A-Z) runs
    without ASCII white space. A text of fewer than five words is one shingle; null texts and
    texts without words have none and are linked with nothing. ``component_id`` is the
    smallest doc_id of the group, ``kept`` marks that document. Repeated rows of one doc_id
    share its group; a row without a doc_id takes the group of its copies, if any. An empty
    table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "set-sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = saved(sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("node")), "shingle-classes")
    nodes = sketches.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "registers")

    width = 2 * BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(band), F.substring("registers", band * width + 1, width)) for band in range(BANDS)])
    bands = nodes.select("node", F.explode(keys).alias("band"))
    buckets = saved(bands.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("classes")).where("classes > 1"), "band-buckets")
    members = saved(bands.join(buckets, "band"), "band-members")

    # Every class against the smallest of its buckets.
    pairs = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    sides = {end: nodes.select(F.col("node").alias(end), F.col("registers").alias(f"registers_{end}"), F.col("n_shingles").alias(f"n_{end}"))
             for end in "ab"}
    likely = saved(pairs.join(sides["a"], "a").join(sides["b"], "b").select("a", "b", "registers_a", "registers_b", "n_a", "n_b")
                   .mapInArrow(_likely(percent), "a long, b long"), "likely-pairs")
    candidates = saved(members.select(F.col("node").alias("doc_id")).distinct(), "band-candidates")
    sets = saved(docs.join(candidates, "doc_id", "left_semi").mapInArrow(_full_sets, "node long, shingles binary"), "shingle-sets")
    a, b = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"shingles_{end}")) for end in "ab")
    links = saved(likely.join(a, "a").join(b, "b").select("a", "b", "shingles_a", "shingles_b")
                  .mapInArrow(_confirmed(percent), "a long, b long"), "near-links")
    labels = saved(connected_components(links), "near-groups")

    # Buckets whose classes are not all connected yet: everything in them, block against block.
    labelled = saved(members.join(labels, "node", "left").select(
        "band", "node", "classes", F.coalesce("component", "node").alias("label")), "labelled-members")
    open_buckets = saved(labelled.where("classes > 2").groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                         .where("low < high").select("band"), "open-buckets")
    blocks = F.ceil(F.col("classes") / BLOCK_CLASSES)
    own = F.pmod(F.xxhash64("node"), blocks)
    met = (labelled.join(open_buckets, "band").select("band", "node", "label", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
           .select("band", "node", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    late = saved(met.join(sets, "node").groupBy("band", "i", "j").applyInPandas(_links_in_block(percent), "a long, b long"), "late-links")
    merged = saved(connected_components(late), "merged-groups")

    groups = labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component"))
    # A class that only a late link connects has no label of its own yet.
    groups = saved(groups.union(merged.join(labels, "node", "left_anti").select("node", "component")), "near-groups")
    resolved = saved(classes.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component")), "class-groups")
    component = F.coalesce("component", "doc_id")
    return sketches.drop("registers").join(resolved, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows that share or lack a doc_id are documents of their own."""
    rows, row_id = with_row_ids(docs)
    dropped = near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"), percent).where(~F.col("kept"))
    return rows.join(saved(dropped.select(F.col("doc_id").alias(row_id)), "near-copies"), row_id, "left_anti").select(docs.columns)
