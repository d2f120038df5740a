"""Physical-plan checks: filters reach the scan, top-k is limited before the
shuffle, and no Python runs inside a query."""

from __future__ import annotations

import pytest

from tenantlens.operators.checks import UNIQUE, Rule, failure_counts
from tenantlens.plans import account_names, activity, diagnostics, engagement, marts, trend
from tenantlens.plans.inputs import staged


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {t: staged(spark, sf001, t) for t in ("raw_events", "raw_campaigns", "raw_accounts")}


def test_channel_window_filters_reach_the_scan_and_topk_is_partial(tables):
    plan = _plan(marts.top_channels_per_client(tables["raw_events"], tables["raw_campaigns"], "2026-12-31"))
    assert "GreaterThanOrEqual(event_date,2026-10-02)" in plan
    assert "In(event_type, [form_fill,meeting_booked])" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_account_ranking_is_limited_before_its_shuffle(tables):
    plan = _plan(marts.top_accounts(tables["raw_events"], tables["raw_accounts"]))
    assert "row_number(), 10, Partial" in plan
    assert "GreaterThanOrEqual(event_date,2024-01-01)" in plan


def test_staging_key_filters_are_pushed(tables):
    plan = _plan(tables["raw_events"].select("event_id"))
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(campaign_id), IsNotNull(client_id), " \
           "IsNotNull(account_id)]" in plan


def test_trend_aggregates_before_its_window(tables):
    plan = _plan(trend.engagement_trend(tables["raw_events"]))
    assert plan.index("Window") < plan.index("partial_count")
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_python_inside_any_query(tables):
    ev, ca, ac = tables["raw_events"], tables["raw_campaigns"], tables["raw_accounts"]
    frames = [
        marts.efficient_campaigns(ev, ca), marts.account_revenue(ev, ac), trend.account_momentum(
            trend.engagement_trend(ev)), diagnostics.future_dated_events(ev), trend.approx_engaged_accounts(ev),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _below_the_last_shuffle(df) -> str:
    plan = _plan(df)
    return plan[plan.rindex("Exchange hashpartitioning"):]


def test_nearly_unique_ids_are_dealt_to_tasks_before_they_are_grouped(tables):
    events = tables["raw_events"]
    current = activity.current_events(events)
    unique = failure_counts(events, [Rule("stage_events", UNIQUE, ("event_id",))])
    for df in (current, unique, engagement.engagement_sessions(current)):
        assert "Aggregate" not in _below_the_last_shuffle(df)


def test_revenue_is_dealt_with_one_join(tables):
    assert _plan(engagement.revenue_attribution(tables["raw_events"])).count("Join ") == 1


def test_similar_names_are_compared_before_their_pairs_are_shuffled(tables):
    plan = _plan(account_names.similar_account_names(tables["raw_accounts"]))
    compared = plan[plan.rindex("array_intersect"):]
    assert "Aggregate" not in compared[:compared.index("Scan")]
