"""Sales credited to the last earlier contact, against a plain walk over each phone's contacts."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from leadframe.plans.ingest import accepted_postbacks
from leadframe.plans.postbacks import credit_sales, credit_sales_job
from leadframe.sources.tables import Tables, table_path


def plain_credit(sales: pd.DataFrame, contacts: pd.DataFrame) -> dict:
    by_phone = {k: sorted(zip(g.contacted_at, g.id, g.contact_type, g.campaign), key=lambda c: c[:2]) for k, g in contacts.groupby("phone")}
    out = {}
    for s in sales.itertuples():
        before = [c for c in by_phone.get(s.phone, []) if c[0] <= s.received_at]
        if before:
            at, contact_id, kind, campaign = before[-1]
            out[s.postback_id] = (len(before), contact_id, kind, campaign, pytest.approx((s.received_at - at).total_seconds() / 3600))
        else:
            out[s.postback_id] = (0, None, None, None, None)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_credit_over_the_tables(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    sales = accepted_postbacks(Tables(spark, root).postbacks).toPandas()
    contacts = pd.read_parquet(table_path(root, "contact_history"))
    contacts["contacted_at"] = contacts.contacted_at.dt.tz_localize(None)
    found = credit_sales_job(spark, root).collect()
    assert {r.postback_id: tuple(r)[3:] for r in found} == plain_credit(sales, contacts)
    assert len(found) == len(sales) and sum(r.contacts_before > 0 for r in found) > 0


def test_equal_times_and_hour_borders(spark):
    """Contacts at the very time of a sale count; of equal times the greatest id is credited. Rows made up for the test."""
    contacts = spark.sql("""select * from values
        (1L, 'a', 'sms', 'x', timestamp'2024-05-01 09:59:59.999999'), (2L, 'a', 'call', 'y', timestamp'2024-05-01 10:00:00'),
        (3L, 'a', 'email', null, timestamp'2024-05-01 10:00:00'), (4L, 'a', 'sms', 'z', timestamp'2024-05-01 10:00:00.000001'),
        (5L, null, 'sms', 'z', timestamp'2024-05-01 10:00:00') t(id, phone, contact_type, campaign, contacted_at)""")
    sales = spark.sql("""select *, cast(2.5 as decimal(10,4)) bid_amount from values
        (1L, 'a', timestamp'2024-05-01 10:00:00'), (2L, 'a', timestamp'2024-05-01 09:00:00'), (3L, 'a', timestamp'2024-05-03 00:00:00'),
        (4L, 'a', timestamp'2024-05-01 09:59:59.999999'), (5L, 'b', timestamp'2024-05-03 00:00:00') t(postback_id, phone, received_at)""")
    found = {r.postback_id: (r.contacts_before, r.contact_id, r.contact_type, r.hours_since) for r in credit_sales(sales, contacts).collect()}
    assert found == {1: (3, 3, "email", 0.0), 2: (0, None, None, None), 3: (4, 4, "sms", pytest.approx(38, abs=1e-6)), 4: (1, 1, "sms", 0.0), 5: (0, None, None, None)}
