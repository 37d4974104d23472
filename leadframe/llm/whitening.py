"""Whitening of embeddings: coordinates along the directions of most variance, each with variance 1.

Entries are rounded down to 256ths first, so sums are exact whole numbers. Directions are fitted
on the distinct vectors, so that copies don't pull them. Spark adds up sums and products over all
vectors; only the covariance matrix, whose size is the vectors' length squared, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.spectrum import leading_eigenpairs
from leadframe.llm.storage import read_table, saved

COMPONENTS = 4
STEPS = 256


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def whole_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """vec_id, x: the entries in whole ``steps``, without vectors that are null or hold null or non-finite entries."""
    values = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf))
    return values.where(finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c * steps)).alias("x"))


def mean_products(distinct: DataFrame, n: int, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates along ``axes`` (columns), centred before multiplying."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if len(batch):
                along = (_matrix(batch.column(0)) - centre) @ axes
                total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = distinct.select("x").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(axes.shape[1] ** 2)
    for row in sums.collect():
        found[row["place"]] = row["value"] / n
    return found.reshape(axes.shape[1], axes.shape[1])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate, with measures of the fit.

    ``vectors`` has vec_id and embedding; other columns are ignored. Null vectors and those with
    null or non-finite entries are left out; repeated rows and rows without a vec_id stay; shorter
    vectors are filled up with zeros. Directions without variance give no component, so an empty
    table, or one vector alone, gives no rows.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (n
    squared times the squared distance from the mean, in whole steps, exact), whitened, explained
    (share of the variance) and identity_error (largest deviation of the whitened vectors'
    covariance from the identity).
    """
    whole = saved(whole_vectors(vectors), "whole-vectors")
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))
    distinct = saved(whole.select("x").distinct(), "distinct-whole-vectors")

    n, total = distinct.count(), [0] * longest
    for row in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        total[row["pos"]] = row["total"]
    centre = np.array(total) / max(n, 1)
    covariance = mean_products(distinct, n, centre, np.eye(longest))
    values, directions = leading_eigenpairs(covariance, components)
    axes = directions / np.sqrt(values)
    identity_error = float(np.abs(mean_products(distinct, n, centre, axes) - np.eye(len(values))).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                along = pa.array(((x - centre) @ axes).ravel())
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
                parts = [batch.column(0), pa.array((x * x).sum(axis=1)), pa.array(x @ np.array(total, np.int64)), pa.ListArray.from_arrays(ends, along)]
                yield pa.RecordBatch.from_arrays(parts, ["vec_id", "squares", "with_total", "whitened"])

    # n²·x·x - 2n·x·S + S·S is the sum over (n·x - S)², in decimals as it outgrows a long.
    exact = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    deviation = exact(n * n) * F.col("squares") - exact(2 * n) * F.col("with_total") + exact(sum(s * s for s in total))
    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values)).cast("array<double>")
    return (whole.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, "vec_id long, squares long, with_total long, whitened array<double>")
            .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error).alias("identity_error")))


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings`` whitened; ``deviation`` is a long, null where it outgrows one."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
