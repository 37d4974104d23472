"""Exact percentiles of integer measures without collecting a group.

``percentile()`` buffers every value of a group in one task.  Response times
are integers, so the same exact answer comes from a histogram: count rows per
(group, value) with a partial aggregation, then walk the cumulative counts of
each group.  A group's histogram has at most one row per distinct value, so
its size is bounded by the value range, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, keys: Sequence[str], value: str, p: float, out: str) -> DataFrame:
    """Linear-interpolation percentile of ``value`` per key (NULL values ignored).

    With the n values sorted as x1..xn the result is taken at position
    1 + p(n-1), interpolating between its two neighbours.  Keys without any
    value are absent from the result.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    hist = hist.withColumn("_cum", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - F.lit(1))
    hist = hist.withColumn("_lo", F.floor(pos)).withColumn("_hi", F.ceil(pos)).withColumn(
        "_frac", pos - F.floor(pos)
    )
    agg = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= F.col("_lo"), F.col(value))).alias("_xlo"),
        F.min(F.when(F.col("_cum") >= F.col("_hi"), F.col(value))).alias("_xhi"),
        F.first("_frac").alias("_frac"),
    )
    x_lo = F.col("_xlo").cast("double")
    return agg.select(*keys, (x_lo + F.col("_frac") * (F.col("_xhi").cast("double") - x_lo)).alias(out))
