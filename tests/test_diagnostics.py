"""Diagnostics on hand-worked rows, on both sides of the broadcast bound."""

from __future__ import annotations

import pytest

from tenantlens.operators import joins
from tenantlens.plans import diagnostics
from tests.conftest import event, staged_accounts, staged_campaigns, staged_events


def _rows():
    return [
        event("e1", "A", "acc_a", "2025-01-02", campaign="k_a"),
        event("e1", "A", "acc_a", "2025-01-02", campaign="k_a"),
        event("e1", "A", "acc_a", "2025-01-02", "click", 5.0, campaign="k_a"),
        event("e2", "A", "acc_b", "2025-01-03", campaign="k_b"),
        event("e3", "B", "acc_a", "2025-01-04", campaign="k_a"),
        event("e4", "B", "acc_ghost", "2025-01-04", campaign="k_ghost"),
    ]


def _dimensions(spark):
    campaigns = staged_campaigns(spark, [("k_a", "A", "email", "n", None, None, 1.0),
                                         ("k_b", "B", "email", "n", None, None, 1.0),
                                         ("k_b", "C", "email", "n", None, None, 1.0)])
    accounts = staged_accounts(spark, [("acc_a", "Co", "Retail", 1, "A"), ("acc_b", "Co", "Retail", 1, "A")])
    return campaigns, accounts


@pytest.mark.parametrize("bound", [None, 0])
def test_tenant_mismatches(spark, monkeypatch, bound):
    if bound is not None:
        monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", bound)
    campaigns, accounts = _dimensions(spark)
    got = sorted(map(tuple, diagnostics.event_client_mismatches(staged_events(spark, _rows()), campaigns,
                                                                accounts).collect()))
    assert got == [("e2", "A", "campaign", "B"), ("e2", "A", "campaign", "C"),
                   ("e3", "B", "account", "A"), ("e3", "B", "campaign", "A")]


@pytest.mark.parametrize("bound", [None, 0])
def test_duplicate_event_ids_count_versions(spark, monkeypatch, bound):
    if bound is not None:
        monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", bound)
    got = [tuple(r) for r in diagnostics.duplicate_event_ids(staged_events(spark, _rows())).collect()]
    assert got == [("e1", 3, 2)]


def test_unknown_keys_are_reported_per_client(spark):
    campaigns, accounts = _dimensions(spark)
    events = staged_events(spark, _rows())
    assert [tuple(r) for r in diagnostics.events_with_unknown_campaign(events, campaigns).collect()] == [
        ("B", "k_ghost", 1, None)]
    assert [tuple(r)[:3] for r in diagnostics.events_with_unknown_account(events, accounts).collect()] == [
        ("B", "acc_ghost", 1)]


def test_row_filters(spark):
    events = staged_events(spark, [
        event("e1", "A", "a", "2025-01-01", "click", -1.0), event("e2", "A", "a", "2025-01-02", "form_fill", 0.0),
        event("e3", "A", "a", None, None, 0.0), event("e4", "A", "a", "2025-01-01", "Form_fill", None),
        event("e5", "A", "a", "2024-12-31", "meeting_booked", -2.0)])
    ids = lambda rows: sorted(r.event_id for r in rows.collect())
    assert ids(diagnostics.negative_revenue_events(events)) == ["e1", "e5"]
    assert ids(diagnostics.revenue_on_non_conversions(events)) == ["e1", "e3"]
    assert ids(diagnostics.future_dated_events(events)) == ["e2"]
    assert ids(diagnostics.null_event_dates(events)) == ["e3"]


def test_duplicate_dimension_keys_count_versions(spark):
    campaigns, accounts = _dimensions(spark)
    got = diagnostics.duplicate_dimension_keys(campaigns, accounts.union(accounts.where("account_id = 'acc_a'")))
    assert sorted(map(tuple, got.collect())) == [("stage_accounts", "acc_a", 2, 1), ("stage_campaigns", "k_b", 2, 2)]
