"""A set of tables that change together.

A job that records its work in several tables must not leave some of them
written and others not.  Here every commit first writes its new files and then
publishes one manifest that names the files of all tables, so readers see all
of a commit or nothing of it.  The tables can start from read-only source files:
appending to a large table adds files beside them, and removing rows writes only
the files that held them anew, so neither copies the table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.session import prepare, work_dir
from leadframe.sources.sinks import _latest_pointer, _publish_pointer, path_exists
from leadframe.sources.tables import SCHEMAS, table_path

TABLES = "_TABLES"

# The file that a row was read from; Spark skips files by conditions on it.
FILE = "_metadata.file_path"


def _in_files(files: list[str]) -> Column:
    return F.col(FILE).isin(files)


class TableStore:
    """Tables below ``base``, on top of the tables below ``source`` if given.

    The store is read as it was when this object was made or last committed.  A
    commit fails if another writer has committed since, as its rows may rest on
    what that writer changed; make a new object and run the job again.
    """

    def __init__(self, spark: SparkSession, base: str, source: str | None = None):
        self.spark, self.base, self.source = prepare(spark), base.rstrip("/"), source
        self._seen, text = _latest_pointer(spark, self.base, TABLES)
        self._tables: dict[str, dict[str, list[str]]] = json.loads(text) if text else {}

    def _entry(self, name: str) -> dict[str, list[str]]:
        """``folders`` that hold the table, and ``dropped`` files in them that don't count any more."""
        if name in self._tables:
            return self._tables[name]
        source = self.source and table_path(self.source, name)
        return {"folders": [source] if source and path_exists(self.spark, source) else [], "dropped": []}

    def exists(self, name: str) -> bool:
        return bool(self._entry(name)["folders"])

    def read(self, name: str) -> DataFrame:
        entry = self._entry(name)
        if not entry["folders"]:
            raise FileNotFoundError(f"no table {name} in {self.base}")
        reader = self.spark.read
        rows = (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).parquet(*entry["folders"])
        return rows.filter(~_in_files(entry["dropped"])) if entry["dropped"] else rows

    @staticmethod
    def files_of(rows: DataFrame) -> list[str]:
        """The distinct values of the column ``file``: one per data file at most."""
        return [r["file"] for r in rows.select("file").distinct().collect()]

    def read_files(self, name: str, files: list[str]) -> DataFrame:
        """The rows of some files of the table."""
        return self.read(name).filter(_in_files(files))

    def commit(self, appended: Mapping[str, DataFrame] | None = None, replaced: Mapping[str, DataFrame] | None = None,
               removed: Mapping[str, DataFrame] | None = None,
               rewritten: Mapping[str, tuple[list[str], DataFrame]] | None = None) -> dict[str, DataFrame]:
        """Add rows to some tables, replace others and change parts of others, all at once.

        ``removed`` has the rows to remove: the table's key as its first column, and ``file``, the
        :data:`FILE` that they were read from.  ``rewritten`` has files and the rows to keep instead
        of theirs.  Returns the rows written per table.
        """
        rewritten = dict(rewritten or {})
        for table, rows in (removed or {}).items():
            files = self.files_of(rows)
            key = rows.columns[0]
            rewritten[table] = files, self.read_files(table, files).join(rows.select(key).distinct(), key, "left_anti")
        name = f"v-{int(time.time() * 1000):d}-{uuid.uuid4().hex[:8]}"
        tables, written = dict(self._tables), {}

        def write(table: str, rows: DataFrame) -> str:
            path = f"{self.base}/{table}/{name}"
            rows.write.mode("errorifexists").parquet(path)
            written[table] = self.spark.read.schema(rows.schema).parquet(path)
            return path

        for table, rows in (appended or {}).items():
            entry = self._entry(table)
            tables[table] = {**entry, "folders": [*entry["folders"], write(table, rows)]}
        for table, rows in (replaced or {}).items():
            tables[table] = {"folders": [write(table, rows)], "dropped": []}
        for table, (files, rows) in rewritten.items():
            if files:
                entry = self._entry(table)
                tables[table] = {"folders": [*entry["folders"], write(table, rows)], "dropped": sorted({*entry["dropped"], *files})}
        self._seen = _publish_pointer(self.spark, self.base, TABLES, json.dumps(tables, sort_keys=True), self._seen)
        self._tables = tables
        return written


def new_store(spark: SparkSession, root: str, name: str) -> TableStore:
    """A store of its own for one job run, on top of the tables below ``root``."""
    return TableStore(spark, work_dir(spark, name), root)
