"""Upserts, partial updates and deletes on plain tables, as joins.

Parquet has no MERGE, so an upsert is a full outer join of target and source
on the (optionally null-safe) key, followed by one projection choosing each
column's new value.  Both sides are shuffled once on the key; no side is
collected.  The caller writes the result as a new table version
(:mod:`leadframe.sources.sinks`), which makes the rewrite atomic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UpdateRule = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def _key_cond(t: DataFrame, s: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    conds = [
        (F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) if null_safe else (F.col(f"t.{k}") == F.col(f"s.{k}")))
        for k in keys
    ]
    return reduce(lambda a, b: a & b, conds)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, UpdateRule] | None = None,
    insert: bool = True,
    null_safe: bool = True,
    insert_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``; returns the merged table.

    * matched keys: each column takes ``update[col](t, s)`` when given, else
      the source value when the source has that column, else the target value;
    * source-only keys are inserted when ``insert`` (columns missing from the
      source take ``insert_values[col]`` or NULL);
    * target-only keys are kept unchanged (nothing is deleted).

    ``t(col)`` and ``s(col)`` in an update rule give the target and source
    values of a column.  The result has the target's columns.
    """
    update = dict(update or {})
    insert_values = dict(insert_values or {})
    src_cols = set(source.columns)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, _key_cond(t, s, keys, null_safe), "full")

    def tv(c: str) -> Column:
        return F.col(f"t.{c}")

    def sv(c: str) -> Column:
        return F.col(f"s.{c}") if c in src_cols else F.lit(None)

    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    out = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in keys:
            value = F.coalesce(tv(c), sv(c)) if not null_safe else F.when(in_t, tv(c)).otherwise(sv(c))
        else:
            if c in update:
                matched = update[c](tv, sv)
            elif c in src_cols:
                matched = sv(c)
            else:
                matched = tv(c)
            inserted = sv(c) if c in src_cols else insert_values.get(c, F.lit(None))
            value = F.when(in_t & in_s, matched).when(in_s, inserted).otherwise(tv(c))
        out.append(value.cast(dtype).alias(c))
    result = j
    if not insert:
        result = result.filter(in_t)
    return result.select(*out)


def patch(target: DataFrame, patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial update: each patch row sets only its non-NULL columns on the matching target row.

    Columns absent from ``patches`` or NULL in a patch row are left unchanged;
    patches for unknown keys are ignored.
    """
    cols = [c for c in patches.columns if c not in keys and c in target.columns]
    rules = {c: (lambda t, s, c=c: F.coalesce(s(c), t(c))) for c in cols}
    return merge(target, patches.select(*keys, *cols), keys, update=rules, insert=False, null_safe=False)


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not among ``keys_df``'s keys (an anti join)."""
    k = keys_df.select(*keys).dropDuplicates()
    return target.join(k, list(keys), "left_anti")


def new_rows(source: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not present in ``existing`` (insert-only delta)."""
    return source.join(existing.select(*keys).dropDuplicates(), list(keys), "left_anti")
