"""Streaming plumbing: file sources with declared schemas, triggers, idempotent batch sinks.

Micro-batch output goes through ``foreachBatch`` into ``<sink>/batch=<id>``
folders (see :func:`leadframe.sources.sinks.write_batch`): a batch replayed
after a failure overwrites its own folder, so the sink never holds a row
twice, and a restart from the checkpoint resumes at the first uncommitted
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadframe.session import prepare
from leadframe.sources.sinks import has_files, read_batches
from leadframe.sources.tables import SCHEMAS, table_path


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source lists folders; a single file is addressed by a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A lead table's files (a folder, glob or single file) read as a stream with its declared schema."""
    prepare(spark)
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(_as_stream_path(spark, path))


def table_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, table), table, max_files_per_trigger)


def start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer; the default trigger processes what is available and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query and re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def earlier_batches(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when nothing was written yet."""
    if not has_files(spark, sink):
        return None
    return read_batches(spark, sink).filter(f"batch < {int(batch_id)}")
