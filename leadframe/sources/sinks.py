"""Table sinks: versioned atomic rewrites and idempotent per-batch appends.

A rewrite (merge result, pruned table, trimmed payloads) is written to a new
version folder; only after the write succeeds is a new ``_CURRENT.<number>``
pointer published (temporary file renamed to a fresh name).  Readers take the
newest pointer, so they see the old version or the new one, never a
half-written table.  Nothing is replaced or deleted; old versions and
pointers are left for the storage layer's retention.

An append keyed by a batch id overwrites the folder of that batch only, so a
replayed micro-batch or a rerun job replaces its own earlier output instead
of adding a second copy.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_all(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _latest_pointer(spark: SparkSession, base: str, prefix: str) -> tuple[int, str | None]:
    """Number and text of the newest ``<prefix>.<number>`` pointer file under ``base``; (0, None) without one."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return 0, None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    names = sorted(n for n in names if n.startswith(prefix + ".") and not n.endswith(".tmp"))
    return (int(names[-1].rsplit(".", 1)[1]), _read_all(spark, f"{base}/{names[-1]}")) if names else (0, None)


def _publish_pointer(spark: SparkSession, base: str, prefix: str, text: str, replaces: int) -> int:
    """Publish the pointer that follows number ``replaces``: written under a temporary name, then renamed.

    Fails if another writer has published that number since. Readers take the highest number, and no file is ever
    replaced or deleted, so a reader sees either the old or the new pointer.
    """
    fs, _ = _fs(spark, base)
    jvm = spark.sparkContext._jvm
    name = f"{prefix}.{replaces + 1:015d}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{base}/{name}")
    if fs.exists(target) or not fs.rename(tmp, target):
        raise RuntimeError(f"{base} was changed by another writer; {name} is not published")
    return replaces + 1


class VersionedTable:
    """A table folder holding immutable versions and a pointer to the current one."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._seen: int | None = None  # number of the version last looked at

    def current_path(self) -> str | None:
        self._seen, name = _latest_pointer(self.spark, self.base, POINTER)
        return f"{self.base}/{name}" if name else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.base}")
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version and make it current; returns its path.

        Fails if another writer has committed since this object last looked at the table.
        """
        if self._seen is None:
            self.current_path()
        name = f"v-{int(time.time() * 1000):d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.base}/{name}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self._seen = _publish_pointer(self.spark, self.base, POINTER, name, self._seen)
        return path


# Spark's default JSON format cuts timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_batch(df: DataFrame, base: str, batch_id: int | str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> str:
    """Write one batch's rows to ``base/batch=<id>``, replacing an earlier write of that batch."""
    path = f"{base.rstrip('/')}/batch={batch_id}"
    w = df.write.mode("overwrite").format(fmt).options(**(JSON_OPTIONS if fmt == "json" else {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_batches(spark: SparkSession, base: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches written below ``base`` (with a ``batch`` column)."""
    r = spark.read.format(fmt).options(**(JSON_OPTIONS if fmt == "json" else {}))
    if schema is not None:
        r = r.schema(schema)
    return r.option("basePath", base).load(base)


def read_sink(spark: SparkSession, base: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The columns of ``schema`` of all batches below ``base``; no rows when nothing was written yet."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    rows = read_batches(spark, base, schema, fmt)
    return rows.select(*spark.createDataFrame([], schema).columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether data files lie below ``path``; a partitioned write of no rows leaves none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().startswith("part-"):
            return True
    return False


def to_json_rows(df: DataFrame) -> DataFrame:
    """One JSON object text per row (NULL fields kept as JSON null), for API-style results."""
    from pyspark.sql import functions as F

    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write a result as JSON lines (one object per row)."""
    to_json_rows(df).write.mode("overwrite").text(path)


MANIFEST = "_PARTITIONS"


class PartitionedTable:
    """A table whose partitions can be replaced one by one, atomically.

    A manifest maps each partition value to the folder holding its files; a
    rewrite writes only the changed partitions to a new folder and then swaps
    the manifest (temporary file + rename).  Readers resolve the manifest, so
    they see the old or the new table, and untouched partitions are never
    rewritten.  Data files keep the partition column inside, so the listed
    folders are read in one scan.
    """

    def __init__(self, spark: SparkSession, base: str, partition_col: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.col = partition_col
        self._seen = 0  # number of the manifest last looked at

    def manifest(self) -> dict[str, str]:
        self._seen, text = _latest_pointer(self.spark, self.base, MANIFEST)
        return json.loads(text) if text else {}

    def read(self) -> DataFrame:
        parts = self.manifest()
        if not parts:
            raise FileNotFoundError(f"no partitions under {self.base}")
        return self.spark.read.parquet(*[f"{self.base}/{rel}" for rel in parts.values()])

    def _write(self, df: DataFrame) -> dict[str, str]:
        from pyspark.sql import functions as F

        name = f"v-{int(time.time() * 1000):d}-{uuid.uuid4().hex[:8]}"
        key = F.coalesce(F.col(self.col).cast("string"), F.lit("__null__"))
        df.withColumn("_part", key).write.mode("errorifexists").partitionBy("_part").parquet(f"{self.base}/{name}")
        written = [r["_part"] for r in self.spark.read.schema("_part string").parquet(f"{self.base}/{name}").distinct().collect()]
        return {v: f"{name}/_part={v}" for v in written}

    def create(self, df: DataFrame) -> None:
        """Write every partition of ``df`` as the table."""
        self.manifest()
        self._publish(self._write(df))

    def replace(self, rows: DataFrame, values: Sequence[str]) -> None:
        """Replace the partitions ``values`` by ``rows`` (partitions left without rows are dropped)."""
        if not values:
            return
        parts = self.manifest()
        for v in values:
            parts.pop(v, None)
        parts.update(self._write(rows))
        self._publish(parts)

    def _publish(self, parts: dict[str, str]) -> None:
        self._seen = _publish_pointer(self.spark, self.base, MANIFEST, json.dumps(parts, sort_keys=True), self._seen)
