"""First-seen deduplication with a fixed time-to-live, exact and skew-aware.

Rule: within a key, rows are taken in (time, id) order; the first row is
accepted; a later row is a duplicate when it is less than ``window`` after
the most recent *accepted* row; duplicates do not extend the window.

The decision restarts at every gap of at least ``window`` between consecutive
rows of a key: the row after such a gap is always accepted.  So the rows are cut
into segments at those gaps (found with the bucketed running maximum of
:mod:`leadframe.operators.asof`, never a whole-key window).

Within a segment each row gets a pointer to the row that would be accepted next
if it were accepted (the first row at least ``window`` later), the pointers are
doubled (one join on row id per doubling), and the accepted rows are the ones
reachable from the segment's first row.  Rows whose pointer leads out of the
segment leave the doubling, so short segments take no part after the first one.
Every join is on a unique row id, so no task receives a whole key, even one that
never pauses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadframe.operators.asof import running_max
from leadframe.session import checkpoint_root


def with_segments(df: DataFrame, keys: Sequence[str], t_micros: str, tie: str, window_micros: int,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_seg``: the (time, id) of the first row of the row's gap-separated segment."""
    d = running_max(df, keys, "_ts", ["_ts", t_micros, tie], t_micros, "_prev_t", bucket_seconds, inclusive=False)
    start = F.col("_prev_t").isNull() | (F.col(t_micros) - F.col("_prev_t") >= F.lit(window_micros))
    d = d.withColumn("_start", F.when(start, F.struct(F.col(t_micros).alias("t"), F.col(tie).alias("i"))))
    d = running_max(d, keys, "_ts", ["_ts", t_micros, tie], "_start", "_seg", bucket_seconds, inclusive=True)
    return d.drop("_prev_t", "_start")


def next_pointers(rows: DataFrame, group: Sequence[str], window: int, bucket_seconds: int) -> DataFrame:
    """(id, nxt): for each row, the first row of its group at least ``window`` later (by time, then id)."""
    queries = rows.select(*group, (F.col("_t") + F.lit(window)).alias("_q"), F.col("id").alias("_qid"),
                          F.lit(0).alias("_kind"), F.lit(None).cast("struct<a:long,b:long>").alias("_v"))
    targets = rows.select(*group, F.col("_t").alias("_q"), F.lit(None).cast("long").alias("_qid"),
                          F.lit(1).alias("_kind"),
                          F.struct((-F.col("_t")).alias("a"), (-F.col("id")).alias("b")).alias("_v"))
    ev = queries.unionByName(targets).withColumn("_qts", F.timestamp_micros("_q"))
    # Walking from the latest time back, the running max of (-t, -id) is the smallest target so far.
    ev = running_max(ev, list(group), "_qts", [F.desc("_q"), F.desc("_kind"), F.desc("_qid")], "_v", "_best",
                     bucket_seconds, inclusive=True, descending=True)
    return ev.filter(F.col("_kind") == 0).select(F.col("_qid").alias("id"), (-F.col("_best.b")).alias("nxt"))


def chain_accepts(rows: DataFrame, group: Sequence[str], window: int, bucket_seconds: int) -> DataFrame:
    """Accepted row ids of the given segments: rows reachable from each segment's first row."""
    checkpoint_root(rows.sparkSession)
    jump = next_pointers(rows, group, window, bucket_seconds).filter(F.col("nxt").isNotNull()).checkpoint()
    levels = []
    while not jump.isEmpty():
        levels.append(jump)
        jump = jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.nxt").alias("nxt")).checkpoint()
    reached = rows.select(F.col("_seg_i").alias("id")).distinct()
    for j in reversed(levels):
        # A row is a fixed number of steps from its segment's first row, so it is added in one way only.
        reached = reached.unionByName(reached.join(j, "id").select(F.col("nxt").alias("id"))).checkpoint()
    return reached


def ttl_dedup(df: DataFrame, keys: Sequence[str], ts: str, tie: str, window_seconds: int,
              out: str = "is_dup", bucket_seconds: int = 3600) -> DataFrame:
    """``df`` (keys, ts, tie and any other columns) with a boolean ``out`` duplicate flag.

    ``tie`` must make (keys, ts, tie) unique.  Key columns may be NULL only if
    the caller has mapped NULL to a value of its own.
    """
    window = int(window_seconds * 1_000_000)
    d = df.withColumn("_ts", F.col(ts)).withColumn("_t", F.unix_micros(F.col(ts)))
    d = with_segments(d, keys, "_t", tie, window, bucket_seconds)
    d = d.withColumn("_seg_t", F.col("_seg.t")).withColumn("_seg_i", F.col("_seg.i")).drop("_seg")
    # The segmented rows are read several times below: computed once, lineage cut.
    checkpoint_root(d.sparkSession)
    d = d.checkpoint()
    group = [*keys, "_seg_t", "_seg_i"]
    rows = d.select(*group, "_t", F.col(tie).alias("id"))
    later = rows.filter(F.col("id") != F.col("_seg_i"))
    # A row alone in its segment is accepted; only longer segments need their pointers.
    followed = later.select(F.col("_seg_i").alias("id")).distinct()
    first = rows.filter(F.col("id") == F.col("_seg_i")).join(followed, "id", "left_semi")
    accepted = chain_accepts(later.unionByName(first), group, window, bucket_seconds).select(F.col("id").alias("_acc"))
    j = d.join(accepted, F.col(tie) == F.col("_acc"), "left")
    j = j.withColumn(out, (F.col(tie) != F.col("_seg_i")) & F.col("_acc").isNull())
    return j.drop("_ts", "_t", "_seg_t", "_seg_i", "_acc")
