"""Every job that has a DuckDB statement returns the same rows as DuckDB, on the sf0.01 tables and on a
copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from leadframe.plans import admin, compliance, dashboard, decisions, ingest, monitoring, pages, recommendations, reports, rollups, storage
from leadframe.plans.sql import duckdb_statements
from leadframe.sources.tables import LEAD_TABLES, table_path
from leadframe.streaming import feeds
from tests.frames import assert_same_rows

MODULES = [rollups, dashboard, reports, ingest, decisions, storage, pages, admin, compliance, monitoring, recommendations, feeds]
ORDERED = {"ping_log", "sms_eligible", "list_categories", "list_mappings", "page_geo", "page_lead_scores",
           "page_publisher_quality", "page_daily_stats", "page_phone_profile", "page_mid_term", "page_contacts", "page_triggers",
           "page_dnc", "page_outcomes", "sms_batch"}


def job_for(name):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duck_over(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in [*LEAD_TABLES, "outcome_events"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck_over(root)


@pytest.mark.parametrize("name", sorted(duckdb_statements()))
def test_job_matches_duckdb_statement(spark, tables, name):
    root, duck = tables
    expected = duck.execute(duckdb_statements()[name]).df()
    actual = job_for(name)(spark, root).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
