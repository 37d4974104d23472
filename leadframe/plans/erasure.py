"""Deletion requests: everything kept about some phones, removed from all tables at once.

Most tables name the phone in a column.  Raw requests hold it inside their body, in
several spellings, or somewhere in text that can't be parsed.  Finding the rows is
one pass over narrow columns; only files that hold such rows are written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import normalize_phone
from leadframe.functions.payloads import with_json
from leadframe.plans.ingest import parse_postbacks
from leadframe.session import checkpoint_root
from leadframe.sources.store import FILE, TableStore, new_store

# Tables with a phone column, and tables whose rows belong to a row of another one.
PHONE_TABLES = ("pings", "mid_term", "sequence_triggers", "contact_history", "list_contacts", "messages", "outcome_events",
                "ping_outcomes")
OWNED_TABLES = {"bid_responses": ("ping_id", "pings"), "outbox": ("mts_id", "mid_term")}
REQUEST_TABLES = ("ping_bodies", "ping_quarantine")


def digit_windows(text: Column) -> Column:
    """Every ten digits in a row, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit("(?=([0-9]{10}))"), F.lit(1))


def request_phones(requests: DataFrame) -> DataFrame:
    """row_id, file, phones: what the bodies of raw ping requests name, or may name if they can't be parsed."""
    parsed = with_json(requests.select("request_id", "body", F.col(FILE).alias("file")), "body", ["phone", "CID"])
    named = F.array(normalize_phone(F.coalesce("_j.phone", "_j.CID")))
    return parsed.select(F.col("request_id").alias("row_id"), "file", F.when(F.col("_j_ok"), named).otherwise(digit_windows(F.col("body"))).alias("phones"))


def postback_phones(postbacks: DataFrame) -> DataFrame:
    """row_id, file, phones of raw sale postbacks, as above."""
    # File and text travel in the id, as parsing keeps no other column.
    carried = F.struct("postback_id", F.col(FILE).alias("file"), F.coalesce("body", "query_string").alias("text"))
    parsed = parse_postbacks(postbacks.withColumn("postback_id", carried))
    named = F.array(normalize_phone(F.col("_phone_raw")))
    return parsed.select(F.col("postback_id.postback_id").alias("row_id"), "postback_id.file",
                         F.when(F.col("_parsed"), named).otherwise(digit_windows(F.col("postback_id.text"))).alias("phones"))


def rows_of_phones(store: TableStore, phones: DataFrame) -> DataFrame:
    """tbl, row_id and file of every row about one of ``phones`` (a column phone), without the rows owned by others."""
    wanted = phones.select("phone").filter(F.col("phone").isNotNull()).distinct().checkpoint()
    parts = []
    for name in filter(store.exists, PHONE_TABLES):
        rows = store.read(name)
        parts.append(rows.select(F.lit(name).alias("tbl"), F.col(rows.columns[0]).alias("row_id"), F.col(FILE).alias("file"), "phone"))
    texts = {name: request_phones for name in REQUEST_TABLES} | {"postbacks": postback_phones}
    for name in filter(store.exists, texts):
        parts.append(texts[name](store.read(name)).select(F.lit(name).alias("tbl"), "row_id", "file", F.explode("phones").alias("phone")))
    return reduce(DataFrame.unionByName, parts).join(wanted, "phone", "left_semi").select("tbl", "row_id", "file").distinct()


def erase_phones(store: TableStore, phones: DataFrame) -> DataFrame:
    """Remove all rows about ``phones`` from the tables of ``store`` in one commit; returns tbl and row_id of each.

    Ids are recorded in the table erasures, phones are not.  A second run finds nothing.
    """
    checkpoint_root(store.spark)
    found = rows_of_phones(store, phones).checkpoint()
    for name, (column, owner) in OWNED_TABLES.items():
        if store.exists(name):
            rows, owners = store.read(name), found.filter(F.col("tbl") == owner).select(F.col("row_id").alias(column))
            owned = rows.select(F.lit(name).alias("tbl"), F.col(rows.columns[0]).alias("row_id"), F.col(FILE).alias("file"), column)
            found = found.unionByName(owned.join(owners.distinct(), column, "left_semi").drop(column))
    found = found.checkpoint()
    names = [r["tbl"] for r in found.select("tbl").distinct().collect()]
    removed = {name: found.filter(F.col("tbl") == name).select(F.col("row_id").alias(store.read(name).columns[0]), "file") for name in names}
    return store.commit(appended={"erasures": found.select("tbl", "row_id").distinct()}, removed=removed)["erasures"]


def opted_out_for_good(dnc: DataFrame) -> DataFrame:
    """Phones whose owners asked never to be contacted again."""
    return dnc.filter((F.col("source") == "opt_out") & F.col("expires_at").isNull()).select("phone")


def erase_phones_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase the phones that opted out for good, in a new store on top of the tables below ``root``.

    The do-not-contact list keeps its rows, so that the phones stay blocked.
    """
    store = new_store(spark, root, "erasure")
    return erase_phones(store, opted_out_for_good(store.read("dnc_list")))
