"""Exact duplicate texts by progressive refinement, in DataFrame functions only.

Texts are first told apart by their length in bytes, then by a hash of their first
characters. Only groups that still hold several documents have their full texts
read and hashed. Texts are equal when they are identical after lower-casing A-Z.

The joins are on group keys. Their small side is an aggregate written to shared
storage, so Spark broadcasts it when it is small and otherwise splits the
partitions of a text that very many documents share.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.row_ids import with_row_ids
from leadframe.llm.storage import read_table, saved

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null is empty. ASCII texts take the fast built-in path."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.char_length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept.

    ``docs`` has doc_id and text; other columns are ignored. Of equal texts the row
    with the largest doc_id stays. Null and empty texts are equal. Repeated rows of
    one doc_id count as members of the group and share its decision; rows without a
    doc_id are kept only where no member has one. An empty table gives no rows.
    """
    return _decisions(docs)


def _decisions(docs: DataFrame, *carried: str) -> DataFrame:
    """The decision for each row of ``docs``, followed by the row's ``carried`` columns."""
    docs = docs.select("doc_id", "text", *carried)
    coarse = {"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)),
              "head": F.xxhash64(normalised(F.substring("text", 1, PREFIX_CHARS)))}
    keyed = docs.withColumns(coarse)

    lengths = keyed.groupBy("n_bytes").agg(F.count("*").alias("n")).where("n > 1").select("n_bytes")
    heads = (keyed.join(lengths, "n_bytes", "left_semi").groupBy("n_bytes", "head")
             .agg(F.count("*").alias("n")).where("n > 1").select("n_bytes", "head", F.lit(True).alias("shared")))
    heads = saved(heads, "shared-text-starts")

    # The full text is hashed only where another document has its length and its start.
    hashed = saved(keyed.join(heads, ["n_bytes", "head"], "left").select(
        "doc_id", "shared", F.when(F.col("shared"), F.sha2(normalised(F.col("text")), 256)).alias("digest"), *carried), "text-digests")
    groups = saved(hashed.where("shared").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "equal-texts")
    out = hashed.join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), *carried)


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The decision for every document, with the SHA-256 of its normalised text."""
    docs = read_table(spark, root, "documents")
    return _decisions(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text; rows that share or lack a doc_id are documents of their own."""
    rows, row_id = with_row_ids(docs)
    dropped = exact_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text")).where(~F.col("kept"))
    return rows.join(saved(dropped.select(F.col("doc_id").alias(row_id)), "exact-copies"), row_id, "left_anti").select(docs.columns)
