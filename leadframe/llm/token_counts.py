"""Token counts of a corpus for every context limit, from an exact length histogram.

Documents are counted by their encoded length before anything is shuffled. Suffix
sums over that histogram then give, for each limit, how many documents and tokens
lie beyond it and how many tokens remain when longer documents are truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table, saved
from leadframe.llm.tokens import encoder, read_vocabulary

# Lengths summed in one window; only the totals of such blocks are summed in one task.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """n_tokens, documents: how many texts have each encoded length; null and empty texts have 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ends in encoder(vocabulary).encode(batch.column(0)):
                lengths, documents = np.unique(np.diff(ends, prepend=0), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(documents, pa.int64())], ["n_tokens", "documents"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    documents, tokens: of exactly this length. documents_over, tokens_over: of the
    longer documents. tokens_kept: what remains of the corpus when documents are
    truncated at this limit. rank: share of documents within the limit, so the
    q-quantile of the lengths is the smallest n_tokens with rank >= q. Between two
    lengths that occur, tokens_kept grows by documents_over for each token more.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumns({"tokens": F.col("n_tokens") * F.col("documents"), "block": block})
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("d_later"), F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("t_later"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = {f"{name}_over": F.col(f"{name[0]}_later") + F.coalesce(F.sum(name).over(longer), F.lit(0)) for name in ("documents", "tokens")}
    return rows.join(blocks, "block").withColumns(over).select(
        "n_tokens", "documents", "tokens", "documents_over", "tokens_over",
        (F.col("t_all") - F.col("tokens_over") + F.col("n_tokens") * F.col("documents_over")).alias("tokens_kept"),
        ((F.col("d_all") - F.col("documents_over")) / F.col("d_all")).alias("rank"))


def token_counts_job(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Counts of ``documents`` for every context limit."""
    histogram = length_histogram(read_table(spark, root, "documents"), read_vocabulary(vocabulary))
    # The histogram is read twice; written once, it costs one encoding of the corpus.
    return context_limits(saved(histogram, "length-histogram"))
