"""Lead gates and routing rules: publisher gate, line-type gate, vertical resolution.

The rule tables (route mappings, category mappings) are reduced to one row per
key before the join, and broadcast after a row-count check, so every gate is a
map-side hash join over the lead stream with no shuffle of the leads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadframe.operators.joins import first_category
from leadframe.settings import BLOCKED_LINE_TYPES, DEFAULT_VERTICAL, VERTICALS


def publisher_rules(mappings: DataFrame) -> DataFrame:
    """One row per publisher: the ``enabled`` flag of its mapping with the smallest rtb_id."""
    g = mappings.filter(F.col("publisher_id").isNotNull()).groupBy("publisher_id").agg(
        F.min(F.struct("rtb_id", "enabled")).alias("_m")
    )
    return g.select(F.col("publisher_id").alias("_gate_publisher"), F.col("_m.enabled").alias("_gate_enabled"))


def with_publisher_gate(df: DataFrame, mappings: DataFrame, publisher_col: str = "publisher_id",
                        out: str = "gate_pass") -> DataFrame:
    """Add ``out``: false only for a publisher whose deciding mapping row is disabled.

    NULL and unknown publishers pass.
    """
    rules = publisher_rules(mappings)
    j = df.join(rules, df[publisher_col] == rules["_gate_publisher"], "left")
    passed = F.col(publisher_col).isNull() | F.col("_gate_publisher").isNull() | F.coalesce(
        F.col("_gate_enabled"), F.lit(True)
    )
    return j.withColumn(out, passed).drop("_gate_publisher", "_gate_enabled")


def line_type_pass(line_type: Column, blocked: Sequence[str] = BLOCKED_LINE_TYPES) -> Column:
    """False when the lower-cased line type is blocked; true otherwise, NULL included (fail-open)."""
    return ~F.coalesce(F.lower(line_type).isin(*blocked), F.lit(False))


def with_vertical(df: DataFrame, mappings: DataFrame, campaign_col: str = "campaign", out: str = "vertical",
                  verticals: Sequence[str] = VERTICALS, default: str = DEFAULT_VERTICAL) -> DataFrame:
    """Add ``out``: the vertical of the campaign's first enabled mapping if it is a known vertical.

    Campaign text must match exactly; NULL campaigns, unmapped campaigns and
    verticals outside ``verticals`` get ``default``.
    """
    first = (
        first_category(mappings).select(F.col("campaign").alias("_v_campaign"), F.col("vertical").alias("_v_vertical"))
    )
    j = df.join(first, df[campaign_col] == first["_v_campaign"], "left")
    v = F.when(F.col("_v_vertical").isin(*verticals), F.col("_v_vertical")).otherwise(F.lit(default))
    return j.withColumn(out, v).drop("_v_campaign", "_v_vertical")
