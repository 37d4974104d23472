"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), ``root`` being the folder with the corpus tables, and
returns the documents that it keeps; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadframe.llm.exact_duplicates import drop_exact_duplicates
from leadframe.llm.near_duplicates import drop_near_duplicates
from leadframe.llm.packing import pack_documents
from leadframe.llm.quality import drop_low_quality
from leadframe.llm.repeated_passages import remove_repeated_passages
from leadframe.llm.storage import read_table, saved
from leadframe.llm.tokens import read_vocabulary

VOCABULARY = "byte_bpe_50k.json"


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that a model fitted on ``labels`` gives the lowest grade."""
    return drop_low_quality(docs, read_table(spark, root, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_first_of_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document stays; passages that an earlier one has already are cut out of its text."""
    return remove_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs, read_vocabulary(VOCABULARY))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("repeated passages", keep_first_of_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next one starts."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
