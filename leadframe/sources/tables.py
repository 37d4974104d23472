"""Declared schemas of the lead tables and a loader that reads them.

Tables are read with their declared schema (no inference), so a missing or
mistyped column fails at planning time instead of producing silent NULLs, and
Catalyst prunes every column a plan does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadframe.session import prepare

S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
AMOUNT = DecimalType(10, 4)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "pings": _schema(
        ("id", L), ("phone", S), ("zip", S), ("zip_source", S), ("publisher_id", S), ("subid", S),
        ("campaign", S), ("ip", S), ("is_duplicate", B), ("raw_payload", S), ("created_at", T),
        ("spine_id", S), ("line_type", S), ("identity_pass", B), ("demographic", S),
    ),
    "bid_responses": _schema(
        ("id", L), ("ping_id", L), ("bid_amount", AMOUNT), ("buyer_id", S), ("routing_number", S),
        ("won", B), ("response_time_ms", I), ("call_forwarded", B), ("call_forwarded_at", T),
        ("bid_status", S), ("raw_response", S), ("created_at", T),
    ),
    "mid_term": _schema(
        ("id", L), ("ping_id", L), ("vertical", S), ("phone", S), ("zip", S), ("publisher_id", S),
        ("subid", S), ("campaign", S), ("rtb_status", S), ("bid_amount", AMOUNT), ("buyer_id", S),
        ("won", B), ("seq_state", S), ("requires_enrichment", B), ("enriched_at", T), ("created_at", T),
    ),
    "sequence_triggers": _schema(
        ("id", L), ("mts_id", L), ("ping_id", L), ("phone", S), ("vertical", S), ("campaign", S),
        ("flow", S), ("action", S), ("was_enrichment_required", B), ("was_contacted_30d", B),
        ("was_in_category", B), ("category_matched", S), ("external_status_code", I),
        ("external_response", S), ("external_latency_ms", I), ("triggered_at", T),
    ),
    "contact_history": _schema(
        ("id", L), ("phone", S), ("contact_type", S), ("channel", S), ("ping_id", L), ("campaign", S),
        ("vertical", S), ("contacted_at", T),
    ),
    "dnc_list": _schema(
        ("id", L), ("phone", S), ("source", S), ("reason", S), ("added_at", T), ("expires_at", T),
        ("added_by", S),
    ),
    "list_contacts": _schema(
        ("id", L), ("phone", S), ("list_id", S), ("contact_ref", S), ("campaign", S), ("vertical", S),
        ("category_key", S), ("enroll_status", S), ("enrolled_at", T), ("last_message_at", T),
        ("message_count", I), ("response_count", I), ("opted_out_at", T), ("created_at", T),
        ("updated_at", T),
    ),
    "messages": _schema(
        ("id", L), ("contact_ref", S), ("message_ref", S), ("phone", S), ("list_id", S), ("campaign", S),
        ("vertical", S), ("channel", S), ("direction", S), ("status", S), ("message_body", S),
        ("response_body", S), ("sent_at", T), ("delivered_at", T), ("responded_at", T),
        ("latency_ms", I), ("created_at", T),
    ),
    "ping_bodies": _schema(
        ("request_id", L), ("route", S), ("path_rtb_id", S), ("body", S), ("identity_answer", S),
        ("remote_ip", S), ("received_at", T),
    ),
    "postbacks": _schema(
        ("postback_id", L), ("content_type", S), ("body", S), ("query_string", S), ("received_at", T),
    ),
    "category_mappings": _schema(
        ("id", L), ("campaign", S), ("vertical", S), ("category_name", S), ("category_key", S),
        ("list_id", S), ("enabled", B), ("created_at", T), ("updated_at", T),
    ),
    "publisher_rtb_mappings": _schema(
        ("rtb_id", S), ("publisher_id", S), ("publisher_name", S), ("campaign", S), ("campaign_id", S),
        ("enabled", B), ("synced_at", T), ("last_ping_at", T), ("created_at", T),
    ),
}

LEAD_TABLES = tuple(SCHEMAS)

# What became of messages and calls: derived from the lead tables, so not one of them.
SCHEMAS["outcome_events"] = _schema(
    ("id", L), ("phone", S), ("ping_id", L), ("vertical", S), ("campaign", S), ("channel", S), ("outcome_type", S),
    ("outcome_value", AMOUNT), ("duration_sec", I), ("source", S), ("trigger_id", L), ("postback_id", L), ("occurred_at", T),
)


def table_path(root: str, name: str) -> str:
    """Location of a table below a tables folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lead table with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to every lead table below one folder: ``Tables(spark, root).pings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return load(self.spark, self.root, name)
