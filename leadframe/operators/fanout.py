"""Rule-based fan-out: match leads to forwarding endpoints by (field, value) rules.

An endpoint's rules are a JSON object; a lead matches when every pair equals
the lead's field with the same JSON type (text never equals a boolean).  Each
lead is exploded into its (field, JSON value) pairs, which meet the endpoints by
an equi-join on their first rule; the lead's pairs then decide on the other rules
— no lead x endpoint cross product.  An endpoint with no rules gets one catch-all
pair that every lead carries.

The endpoints are broadcast: a shuffle by pair would bring all leads to the task
of the catch-all pair.  So leads are matched where they are, row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CATCH_ALL = "*"


def json_value(c: Column) -> Column:
    """JSON text of a scalar column value ('"text"', 'true', '12'); NULL stays NULL."""
    return F.when(c.isNotNull(), F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1))


def endpoint_rules(endpoints: DataFrame) -> DataFrame:
    """(endpoint, rules) for enabled endpoints, rules being (field, value JSON) pairs; empty rules become one catch-all pair."""
    e = endpoints.filter(F.col("enabled")).select(
        F.col("name").alias("endpoint"), F.from_json("rules", "map<string,variant>").alias("_m")
    )
    pairs = F.transform(
        F.map_entries("_m"), lambda kv: F.struct(kv["key"].alias("field"), F.to_json(kv["value"]).alias("value"))
    )
    catch_all = F.array(F.struct(F.lit(CATCH_ALL).alias("field"), F.lit(CATCH_ALL).alias("value")))
    return e.select("endpoint", F.when(F.size("_m") > 0, pairs).otherwise(catch_all).alias("rules"))


def record_pairs(fields: Sequence[str]) -> Column:
    """The (field, value JSON) pairs of a record's non-NULL fields, plus the catch-all pair."""
    pairs = [F.struct(F.lit(f).alias("field"), json_value(F.col(f)).alias("value")) for f in fields]
    pairs.append(F.struct(F.lit(CATCH_ALL).alias("field"), F.lit(CATCH_ALL).alias("value")))
    return F.filter(F.array(*pairs), lambda pair: pair["value"].isNotNull())


def fanout_match(records: DataFrame, endpoints: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One row (id, endpoint) per record and enabled endpoint whose rules all match."""
    rules = endpoint_rules(endpoints).withColumn("_pair", F.col("rules")[0])
    # No list is empty; the outer form keeps Spark from working out the pairs once more to check that.
    pairs = records.select(id_col, record_pairs(fields).alias("_pairs")).select(
        id_col, "_pairs", F.explode_outer("_pairs").alias("_pair")
    )
    met = pairs.join(F.broadcast(rules), "_pair")
    return met.filter(F.forall("rules", lambda rule: F.array_contains("_pairs", rule))).select(id_col, "endpoint")


LEAD_COLUMNS = ["id", "phone", "zip", "publisher_id", "subid", "campaign", "ip"]
LEAD_FIELDS = [*LEAD_COLUMNS[1:], "won"]


def lead_records(pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Ping fields plus won = any of its responses won."""
    won = responses.filter("won").select(F.col("ping_id").alias("_wid")).distinct()
    p = pings.select(LEAD_COLUMNS)
    return p.join(won, F.col("id") == F.col("_wid"), "left").select(*LEAD_COLUMNS, F.col("_wid").isNotNull().alias("won"))


def fanout_leads(pings: DataFrame, responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Stored pings matched to enabled forwarding endpoints: one (id, endpoint) row per match."""
    return fanout_match(lead_records(pings, responses), endpoints, "id", LEAD_FIELDS)
