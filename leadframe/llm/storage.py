"""Corpus tables, and intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadframe.session import checkpoint_root


# Texts vary in length, so what Spark hands to Python at once is bounded in bytes as well as in rows.
BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    _bound_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs its own tasks, not the steps
    before. It also lets Spark see real sizes and split skewed join partitions.
    The files stay until the folder is emptied, as the result may still read them.
    """
    spark = df.sparkSession
    _bound_batches(spark)
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
