"""Hand-worked edge cases of the marts, on small made-up rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantlens.operators.joins import materialize
from tenantlens.operators.ranking import number_within
from tenantlens.operators.staging import stage_ad_spend
from tenantlens.plans import marts
from tenantlens.sources.schemas import RAW_AD_SPEND
from tests.conftest import event, raw_events, staged_accounts, staged_campaigns, staged_events


def _campaign(cid, client, channel, budget=100.0):
    return (cid, client, channel, f"name {cid}", None, None, budget)


def test_ties_keep_more_than_k_rows(spark):
    # Channel sums 500, 300, 200, 200, 100 for one client.
    sums = {"linkedin": 500.0, "google": 300.0, "email": 200.0, "display": 200.0, "content": 100.0}
    events = staged_events(spark, [
        event(f"e{i}", "c1", "a1", "2025-03-01", "form_fill", rev, campaign=f"k{i}")
        for i, rev in enumerate(sums.values())
    ])
    campaigns = staged_campaigns(spark, [_campaign(f"k{i}", "c1", ch) for i, ch in enumerate(sums)])
    got = marts.top_channels_per_client(events, campaigns, as_of="2025-04-01")
    ranks = sorted((r.channel, r.channel_rank) for r in got.collect())
    assert ranks == [("display", 3), ("email", 3), ("google", 2), ("linkedin", 1)]


def test_trailing_window_has_inclusive_lower_bound_and_no_upper_bound(spark):
    events = staged_events(spark, [
        event("e1", "c1", "a1", "2024-12-31", "meeting_booked", 1.0),
        event("e2", "c1", "a1", "2025-01-01", "meeting_booked", 10.0),
        event("e3", "c1", "a1", "2025-04-02", "form_fill", 100.0),
        event("e4", "c1", "a1", "2025-03-01", "click", 1000.0),
        event("e5", "c1", "a1", "2025-03-01", "MEETING_BOOKED", 1000.0),
    ])
    campaigns = staged_campaigns(spark, [_campaign("camp_1", "c1", "email")])
    got = marts.top_channels_per_client(events, campaigns, as_of="2025-04-01").collect()
    assert [(r.channel, r.total_revenue_influenced) for r in got] == [("email", Decimal("110.000000"))]


def test_unknown_campaign_forms_a_null_channel(spark):
    events = staged_events(spark, [
        event("e1", "c1", "a1", "2025-03-01", "form_fill", 900.0, campaign="nope"),
        event("e2", "c1", "a1", "2025-03-01", "form_fill", 100.0, campaign="k1"),
    ])
    campaigns = staged_campaigns(spark, [_campaign("k1", "c1", "email")])
    got = sorted((r.channel_rank, r.channel) for r in
                 marts.top_channels_per_client(events, campaigns, as_of="2025-04-01").collect())
    assert got == [(1, None), (2, "email")]


def test_repeated_campaign_key_counts_once_per_row(spark):
    events = staged_events(spark, [event("e1", "c1", "a1", "2025-03-01", "form_fill", 50.0, campaign="k1")])
    campaigns = staged_campaigns(spark, [_campaign("k1", "c1", "email"), _campaign("k1", "c1", "email", 7.0)])
    got = marts.channel_revenue_ranking(events, campaigns, as_of="2025-04-01").collect()
    assert [(r.channel, r.total_revenue_influenced) for r in got] == [("email", Decimal("100.000000"))]


def test_peer_average_is_per_client_and_channel_and_includes_itself(spark):
    # Email budget / meetings: client A 1000/2, 900/1, 400/0; client B 100/1.
    campaigns = staged_campaigns(spark, [
        _campaign("a1", "A", "email", 1000.0), _campaign("a2", "A", "email", 900.0),
        _campaign("a3", "A", "email", 400.0), _campaign("b1", "B", "email", 100.0),
    ])
    rows = [event("m1", "A", "x", "2025-01-01", "meeting_booked", campaign="a1"),
            event("m2", "A", "x", "2025-01-01", "meeting_booked", campaign="a1"),
            event("m3", "A", "x", "2025-01-01", "meeting_booked", campaign="a2"),
            event("m4", "B", "x", "2025-01-01", "meeting_booked", campaign="b1"),
            event("m5", "A", "x", "2025-01-01", "click", campaign="a3")]
    events = staged_events(spark, rows)
    got = {r.campaign_id: (r.cost_per_meeting, r.avg_cost_per_meeting_for_channel)
           for r in marts.efficient_campaigns(events, campaigns).collect()}
    assert got == {"a1": (500.0, 700.0), "a2": (900.0, 700.0), "b1": (100.0, 100.0)}
    by_channel = {r.campaign_id: r.avg_cost_per_meeting_for_channel
                  for r in marts.efficient_campaigns(events, campaigns, peer_keys=("channel",)).collect()}
    assert by_channel == {"a1": 500.0, "a2": 500.0, "b1": 500.0}
    best = marts.outperforming_campaigns(marts.efficient_campaigns(events, campaigns)).collect()
    assert [r.campaign_id for r in best] == ["a1"]


def test_efficiency_keys_come_from_the_campaign_side(spark):
    campaigns = staged_campaigns(spark, [_campaign("k", "A", "email", 600.0)])
    events = staged_events(spark, [
        event("m1", "A", "x", "2025-01-01", "meeting_booked", campaign="k"),
        event("m2", "A", "x", "2025-01-01", "meeting_booked", campaign="k"),
        event("m3", "B", "x", "2025-01-01", "meeting_booked", campaign="k"),
        event("m4", "A", "x", "2025-01-01", "meeting_booked", campaign="unknown"),
    ])
    got = sorted(((r.client_id, r.campaign_id, r.meetings_booked, r.cost_per_meeting)
                  for r in marts.efficient_campaigns(events, campaigns).collect()), key=str)
    assert got == sorted([("A", "k", 2, 300.0), ("A", "k", 1, 600.0), (None, None, 1, None)], key=str)


def test_top_accounts_credit_the_account_client_and_rank_null_revenue_last(spark):
    events = staged_events(spark, [
        event("e1", "X", "a", "2024-02-01", "meeting_booked", 100.0),
        event("e2", "X", "a", "2024-02-01", "click"),
        event("e3", "X", "a", "2024-02-01", "click"),
        event("e4", "X", "a", "2024-02-01", "click"),
        event("e5", "X", "b", "2024-02-01", "form_fill", 100.0),
        event("e6", "X", "c", "2024-02-01", "click"),
        event("e7", "X", "d", "2024-02-01", "click"),
        event("e8", "X", "a", "2023-12-31", "form_fill", 5000.0),
        event("e9", "X", "zz", "2024-02-01", "form_fill", 9000.0),
    ])
    accounts = staged_accounts(spark, [(a, f"Co {a}", "Retail", 10, "Owner") for a in "abcd"])
    got = [(r.account_id, r.client_id, r.account_rank, r.revenue_per_event)
           for r in marts.top_accounts(events, accounts, "2024-01-01", k=3).orderBy("account_rank").collect()]
    assert got == [("a", "Owner", 1, 25.0), ("b", "Owner", 2, 100.0), ("c", "Owner", 3, None)]


def test_global_top_accounts_keep_unmatched_events(spark):
    events = raw_events(spark, [
        event("e1", "X", "a", "2024-02-01", "form_fill", 10.0),
        event("e2", "X", None, "2024-02-01", "form_fill", 30.0),
        event("e3", "X", "ghost", "2024-02-01", "form_fill", 20.0),
    ])
    accounts = spark.createDataFrame([("a", "Co", "Retail", 1, "c")],
                                     "account_id string, account_name string, industry string, "
                                     "employee_count int, client_id string")
    got = [(r.account_id, r.account_name, r.total_revenue) for r in
           marts.top_accounts_global(events, accounts, "2024-01-01", 2).collect()]
    assert got == [(None, None, Decimal("30.000000")), ("ghost", None, Decimal("20.000000"))]


def test_budget_variance_labels_and_percentages(spark):
    campaigns = staged_campaigns(spark, [_campaign(f"k{i}", "A", "google", b)
                                         for i, b in enumerate([100.0, 100.0, 100.0, 100.0, 0.0])])
    spend = stage_ad_spend(spark.createDataFrame(
        [("k0", None, 80.0), ("k1", None, 120.0), ("k2", None, 60.0), ("k2", None, 40.0),
         ("k4", None, 10.0), ("k3", None, None), ("ghost", None, 5.0)], RAW_AD_SPEND))
    got = {r.campaign_id: (r.variance, r.variance_pct, r.status)
           for r in marts.campaign_budget_variance(campaigns, spend).collect()}
    assert got == {
        "k0": (Decimal("20.000000"), 20.0, "under_budget"),
        "k1": (Decimal("-20.000000"), -20.0, "over_budget"),
        "k2": (Decimal("0.000000"), 0.0, "under_budget"),
        "k3": (Decimal("100.000000"), 100.0, "under_budget"),
        "k4": (Decimal("-10.000000"), None, "over_budget"),
    }
    over = marts.over_budget_campaigns(marts.campaign_budget_variance(campaigns, spend)).collect()
    assert sorted(r.campaign_id for r in over) == ["k1", "k4"]


def test_numbering_without_a_cut_spreads_a_hot_group_over_tasks(spark):
    rng = random.Random(3)
    # Made-up rows: one client holds most of them; values repeat so ties need the id tie-break.
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), f"k{i:05d}",
             rng.choice([None, 1.0, 2.0, 5.0])) for i in range(4000)]
    df = spark.createDataFrame(rows, "client string, id string, v double").repartition(5)
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("id")]
    seen = []

    def keep(d):
        stored = materialize(d)
        seen.append(stored)
        return stored

    got = number_within(df, ["client"], order, "n", checkpoint=keep, partitions=8)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("client").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert seen[0].where("client = 'hot'").select("__task").distinct().count() > 1
