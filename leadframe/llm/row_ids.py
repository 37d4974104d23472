"""Ids that name one row each, for steps whose decisions must follow the row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadframe.llm.storage import saved


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a long column that names each row, and that column's name.

    The id is the doc_id, unless the row has none or shares it. Such rows get a negative id from
    doc_id and text; of those that agree in both, one is left. Where all doc_ids differ, the
    rows with shared ids are none, and Spark skips the steps for them.
    """
    name = "row_id"
    while name in docs.columns:
        name += "_"
    shared = saved(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id"), "shared-doc-ids")
    alone = docs.where("doc_id is not null").join(shared, "doc_id", "left_anti").select(*docs.columns, F.col("doc_id").cast("long").alias(name))
    others = docs.join(shared, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
    named = others.withColumn(name, -F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) - 1).dropDuplicates([name])
    return alone.unionByName(named), name
