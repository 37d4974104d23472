"""Optional predicates: only the filters a caller supplies become conditions.

Conditions are plain column comparisons, so Catalyst pushes them into the
parquet scan (``PushedFilters``) and prunes row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_optional(
    df: DataFrame,
    eq: Mapping[str, object] | None = None,
    ge: Mapping[str, object] | None = None,
    le: Mapping[str, object] | None = None,
    gt: Mapping[str, object] | None = None,
) -> DataFrame:
    """Filter by every supplied (non-None) value: equality, >=, <= and > per column."""
    conds: list[Column] = []
    for ops, make in ((eq, lambda c, v: F.col(c) == F.lit(v)), (ge, lambda c, v: F.col(c) >= F.lit(v)),
                      (le, lambda c, v: F.col(c) <= F.lit(v)), (gt, lambda c, v: F.col(c) > F.lit(v))):
        for c, v in (ops or {}).items():
            if v is not None:
                conds.append(make(c, v))
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def between_times(df: DataFrame, col: str, since: str | None = None, date_from: str | None = None,
                  date_to: str | None = None, until: str | None = None) -> DataFrame:
    """``since`` is exclusive, ``until`` inclusive; ``date_from``/``date_to`` are inclusive UTC days."""
    if since is not None:
        df = df.filter(F.col(col) > F.to_timestamp(F.lit(since)))
    if until is not None:
        df = df.filter(F.col(col) <= F.to_timestamp(F.lit(until)))
    if date_from is not None:
        df = df.filter(F.to_date(col) >= F.to_date(F.lit(date_from)))
    if date_to is not None:
        df = df.filter(F.to_date(col) <= F.to_date(F.lit(date_to)))
    return df
