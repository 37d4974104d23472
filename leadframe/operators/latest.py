"""Latest-row-per-key as an aggregation.

``max(struct(order..., values...))`` is an ordinary aggregate: Spark computes
it partially before the shuffle, so a key holding a large share of the rows
costs one small partial result per task instead of one giant sorted window
partition.  Ties on the order columns are broken by the next struct fields,
so callers put a unique column (an id) last in ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    where: Column | None = None,
    prefix: str = "",
) -> DataFrame:
    """One row per key with ``values`` of the row greatest in ``order``.

    ``where`` restricts the rows considered (keys without such rows are absent).
    Output columns: keys, then ``prefix + order`` and ``prefix + values``.
    """
    if where is not None:
        df = df.filter(where)
    fields = list(dict.fromkeys([*order, *values]))
    agg = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{f}").alias(prefix + f) for f in fields])


def earliest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Like :func:`latest_by` with the smallest ``order`` row."""
    fields = list(dict.fromkeys([*order, *values]))
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{f}").alias(prefix + f) for f in fields])


def latest_value(value: str, order: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the greatest-``order`` row among rows where it applies.

    NULL ``value`` rows are skipped, so this is "latest non-NULL value" when
    ``where`` is omitted.
    """
    cond = F.col(value).isNotNull() if where is None else (where & F.col(value).isNotNull())
    return F.max(F.when(cond, F.struct(*order, F.col(value).alias("_v"))))["_v"]
