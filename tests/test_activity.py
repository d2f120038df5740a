"""The activity reports on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tenantlens.operators.staging import stage_ad_spend
from tenantlens.plans import activity
from tenantlens.sources.schemas import RAW_AD_SPEND
from tests.conftest import LOADED, event, staged_accounts, staged_campaigns, staged_events

DAY = dt.date.fromisoformat


def _spend(spark, rows):
    return stage_ad_spend(spark.createDataFrame([(c, d and DAY(d), a) for c, d, a in rows], RAW_AD_SPEND))


def test_latest_delivery_wins_as_a_whole(spark):
    later = LOADED + dt.timedelta(days=1)
    events = staged_events(spark, [
        event("e1", "A", "a", "2025-01-02", "click", 9.0),
        event("e1", "A", "a", None, None, None, loaded=later),
        event("e2", "A", "a", None, "click", 9.0),
        event("e2", "A", "a", "2025-01-01", "click", None),
        event("e2", "A", "a", "2025-01-01", "click", None),
    ])
    got = activity.current_events(events)
    assert got.columns == events.columns
    assert sorted((r.event_id, r.event_date, r.event_type, r.revenue_influenced) for r in got.collect()) == [
        ("e1", None, None, None), ("e2", DAY("2025-01-01"), "click", None)]
    assert sorted(map(str, activity.current_events(got).collect())) == sorted(map(str, got.collect()))


def test_journey_takes_first_dates_and_the_furthest_step(spark):
    events = staged_events(spark, [
        event("e1", "A", "a", "2025-01-05", "click"), event("e2", "A", "a", "2025-01-03", "click"),
        event("e3", "A", "a", "2025-01-10", "meeting_booked"), event("e4", "A", "a", "2025-02-01", "form_fill"),
        event("e5", "A", "b", None, "form_fill"), event("e6", "A", "b", "2025-01-01", "impression"),
        event("e7", "A", "c", "2025-01-01", "Click"), event("e8", "A", "c", "2025-01-01", None),
    ])
    assert sorted(map(tuple, activity.account_journey(events).collect())) == [
        ("A", "a", None, DAY("2025-01-03"), DAY("2025-02-01"), DAY("2025-01-10"), "meeting_booked", 7),
        ("A", "b", DAY("2025-01-01"), None, None, None, "form_fill", None)]


def test_channel_performance_counts_a_shared_campaign_for_each_owner(spark):
    campaigns = staged_campaigns(spark, [(k, c, ch, "n", None, None, 1.0) for k, c, ch in
                                         [("k", "A", "email"), ("k", "A", "email"), ("k", "B", None), ("s", "A", "google")]])
    events = staged_events(spark, [
        event("e1", "Z", "a", "2025-01-02", "meeting_booked", 30.0, campaign="k"),
        event("e2", "Z", "a", "2025-01-09", "click", 5.0, campaign="k"),
        event("e3", "Z", "a", "2025-01-09", "click", 5.0, campaign="unknown")])
    spend = _spend(spark, [("k", "2025-01-31", 10.0), ("k", "2025-01-31", 10.0), ("s", None, None)])
    got = activity.channel_performance_by_month(events, campaigns, spend).collect()
    january, zero = DAY("2025-01-01"), Decimal(0)
    assert sorted(map(tuple, got), key=str) == [
        ("A", "email", january, 0, 1, 0, 1, Decimal(30), Decimal(20), 20.0, 1.5),
        ("A", "google", None, 0, 0, 0, 0, zero, zero, None, None),
        ("B", None, january, 0, 1, 0, 1, Decimal(30), Decimal(20), 20.0, 1.5)]


def test_coverage_counts_accounts_once(spark):
    accounts = staged_accounts(spark, [("a", "x", "Retail", 1, "A"), ("a", "y", "Retail", 1, "A"), ("b", "x", "Retail", 1, "A"),
                                       ("c", "x", "Retail", 1, "A"), ("a", "x", None, 1, "B"), ("d", "x", "Tech", 1, "B")])
    events = staged_events(spark, [
        event("e1", "Z", "a", "2025-03-31", "click"), event("e2", "Z", "a", "2025-04-01", "form_fill"),
        event("e3", "Z", "b", "2030-01-01", None), event("e4", "Z", "c", "2025-03-30", "form_fill"),
        event("e5", "Z", "d", None, "form_fill")])
    got = activity.target_account_coverage(events, accounts, as_of="2025-04-10", days=10).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("A", "Retail", 3, 2, 1, 2 / 3), ("B", "Tech", 1, 0, 0, 0.0), ("B", None, 1, 1, 1, 1.0)]


def test_budget_runs_out_when_the_total_first_exceeds_it(spark):
    campaigns = staged_campaigns(spark, [
        ("k", "A", "email", "n", None, DAY("2025-01-10"), 20.0), ("k", "A", "email", "n", None, None, 25.0),
        ("k", "A", "email", "n", None, DAY("2025-01-01"), 30.0), ("k", "A", "email", "n", None, None, None),
        ("idle", "A", "email", "n", None, None, -1.0)])
    spend = _spend(spark, [("k", "2025-01-01", 10.0), ("k", "2025-01-01", 10.0), ("k", "2025-01-02", 8.0), ("k", "2025-01-02", -2.0),
                           ("k", "2025-01-03", -20.0), ("k", None, 99.0), ("k", "2025-01-04", None)])
    got = {(r.campaign_id, r.budget): (r.exhausted_on, r.days_before_end)
           for r in activity.budget_exhaustion_dates(campaigns, spend).collect()}
    assert got == {("k", Decimal(20)): (DAY("2025-01-02"), 8), ("k", Decimal(25)): (DAY("2025-01-02"), None),
                   ("k", Decimal(30)): (None, None), ("k", None): (None, None), ("idle", Decimal(-1)): (None, None)}
