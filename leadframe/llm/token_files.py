"""Token files: the ids of a corpus in document order, range-coded, as a Parquet folder.

Each row of a token file is a run of whole documents, coded by
:mod:`leadframe.llm.range_coder` in independent blocks with a checksum each. Spark's
own Parquet writer stores the rows, so a file appears only when its task has
finished, and any store that Spark can write to will do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadframe.llm import range_coder
from leadframe.llm.storage import read_table
from leadframe.llm.tokens import ID_TYPE, encoder, read_vocabulary
from leadframe.session import checkpoint_root

END_ID = 2
# Ids coded together in one row; a row is longer only if a single document is.
RUN_IDS = 8_000_000

RUN_SCHEMA = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, block_ids int, id_bits int, "
              "checksums binary, sizes binary, words binary")
_RUN_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int32(),
              pa.binary(), pa.binary(), pa.binary()]
_RUN_NAMES = [field.split()[0] for field in RUN_SCHEMA.split(", ")]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents, in ascending doc_id order, each closed by ``end_id``.

    ``docs`` has doc_id and text; other columns are ignored. A null or empty text is
    its end id alone. A null doc_id comes first; rows of one doc_id stand together in
    any order. An empty table gives a folder without rows.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0

        def run() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            c = range_coder.encode(ids)
            row = [part, start, len(ids), doc_ids, [len(t) for t in texts], c.block_ids, c.id_bits,
                   c.checksums.astype("<u4").tobytes(), c.sizes.astype("<u4").tobytes(), c.words.astype("<u4").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _RUN_TYPES)], _RUN_NAMES)

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for ids, ends in encoder(vocabulary).encode(batch.column(1)):
                for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                    doc_ids.append(next(names))
                    texts.append(np.append(ids[a:b], ID_TYPE.type(end_id)))
                    held += b - a + 1
                    if held >= RUN_IDS:
                        yield run()
                        doc_ids, texts, start, held = [], [], start + held, 0
        if texts:
            yield run()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, RUN_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included. A block
    that doesn't match its checksum fails the read.
    """
    runs = spark.read.schema(RUN_SCHEMA).parquet(path)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = [np.frombuffer(row[k], "<u4") for k in ("checksums", "sizes", "words")]
                ids = range_coder.decode(range_coder.Coded(row["n_ids"], row["block_ids"], row["id_bits"], *parts))
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                cuts = pa.py_buffer(np.concatenate([[0], ends * ID_TYPE.itemsize]).astype(np.int64).tobytes())
                content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, cuts, pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + ends - lengths), pa.array(lengths), content.cast(pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    # One row per written partition, so the sum over all of them is small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    documents = runs.mapInArrow(restore, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_files_job(spark: SparkSession, root: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Write ``documents`` as token files, read them back, and give each document's place and the CRC-32 of its ids."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, root, "documents"), path, read_vocabulary(vocabulary))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
