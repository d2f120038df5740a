"""Results that involve UTC instants do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tenantlens.functions.columns import utc_date, utc_instant
from tenantlens.plans import diagnostics, trend
from tests.compare import assert_same
from tests.conftest import event, raw_events


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_helpers_ignore_the_session_zone(pacific):
    late_evening = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = raw_events(pacific, [event("e1", "c", "a", "2025-03-01", loaded=late_evening)])
    row = df.select(utc_date("loaded_at").alias("d"),
                    (df.loaded_at < utc_instant("2025-03-02 00:00:00")).alias("before")).first()
    assert row.d == dt.date(2025, 3, 1) and row.before is True


def test_future_dated_events_in_another_zone(pacific, sf001):
    assert_same(diagnostics.future_dated_events_job(pacific, sf001), diagnostics.FUTURE_DATED_EVENTS_SQL, sf001)


def test_landing_months_in_another_zone(pacific):
    rows = [event("e1", "c", "a", "2025-01-31", loaded=dt.datetime(2025, 1, 31, 23, 0, tzinfo=dt.timezone.utc)),
            event("e2", "c", "a", "2025-03-01", loaded=dt.datetime(2025, 3, 1, 1, 0, tzinfo=dt.timezone.utc))]
    assert trend.landing_months(raw_events(pacific, rows)) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1),
                                                               dt.date(2025, 3, 1)]
