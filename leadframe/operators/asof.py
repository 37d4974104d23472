"""Running "latest value so far" per key, without one window partition per key.

A window ``PARTITION BY key ORDER BY ts`` sorts every row of a key in one
task, so a key holding a third of the rows becomes one enormous task.  Here
the time axis is cut into buckets: the running maximum is computed inside
each (key, bucket) partition, and the carry-in from earlier buckets comes from
a per-(key, bucket) summary table whose size is bounded by the time span
divided by the bucket width, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``bucket_seconds``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    order: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int = 3600,
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows up to this row in ``order``.

    ``order`` must start with ``ts`` and end with columns making it total.
    ``inclusive`` includes the current row.  NULL values are ignored; rows
    with no earlier non-NULL value get NULL.  With ``descending`` the rows are
    walked from the latest time back (``order`` then holds descending columns).
    """
    b = "_rm_bucket"
    d = df.withColumn(b, bucket_of(F.col(ts), bucket_seconds))
    w_in = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    d = d.withColumn("_rm_in", F.max(value).over(w_in))
    summary = d.groupBy(*keys, b).agg(F.max(value).alias("_rm_bmax"))
    w_prev = Window.partitionBy(*keys).orderBy(F.desc(b) if descending else F.asc(b)).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("_rm_prev", F.max("_rm_bmax").over(w_prev)).drop("_rm_bmax")
    d = d.join(summary, [*keys, b], "left")
    return d.withColumn(out, F.greatest("_rm_in", "_rm_prev")).drop(b, "_rm_in", "_rm_prev")


def with_last_before(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    ts: str,
    history_ts: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Each row with ``last``, the latest row of ``history`` with its key at or before its time, and ``n_before``.

    ``n_before`` counts all such rows.  ``last`` is a struct of ``history_ts``, ``order`` (which decides between
    equal times; greatest wins) and ``values``, NULL without any.  Rows of both tables meet only inside one hour
    of one key; what lies before an hour comes from one summary row per key and hour.
    """
    fields = [history_ts, *order, *values]
    events = rows.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    past = history.select(F.col(key).alias("_key"), F.col(history_ts).alias("_at"), F.lit(0).alias("_kind"), F.struct(*fields).alias("_past"))
    events = events.unionByName(past, allowMissingColumns=True).withColumn("_bucket", bucket_of(F.col("_at"), bucket_seconds))

    inside = Window.partitionBy("_key", "_bucket").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("_key", "_bucket").agg(F.max("_past").alias("_last"), F.count("_past").alias("_n")).select(
        "_key", "_bucket", F.max("_last").over(earlier).alias("_last_earlier"), F.sum("_n").over(earlier).alias("_n_earlier"))
    found = events.select("*", F.max("_past").over(inside).alias("_last_inside"), F.count("_past").over(inside).alias("_n_inside"))
    return found.filter(F.col("_kind") == 1).join(hours, ["_key", "_bucket"], "left").select(
        "_row.*",
        F.coalesce("_last_inside", "_last_earlier").alias("last"),
        (F.col("_n_inside") + F.coalesce("_n_earlier", F.lit(0))).alias("n_before"),
    )
