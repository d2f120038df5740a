"""Attribution, sessions, funnel paths, retention, similar names and cost percentiles on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tenantlens.operators import joins
from tenantlens.plans import account_names, diagnostics, engagement, marts
from tests.conftest import event, staged_accounts, staged_campaigns, staged_events


def test_revenue_is_dealt_to_touches_and_adds_up(spark):
    rows = [event("1", "c", "a", "2025-03-01", campaign="k1"), event("2", "c", "a", "2025-03-31", "click", campaign="k2"),
            event("3", "c", "a", "2025-03-31", "form_fill", 100.0, campaign="k3"),  # 30 days after the first touch
            event("4", "c", "a", "2025-04-01", "meeting_booked", -1.0, campaign="k3"),  # the first touch is too old
            event("5", "c", "a", None, "form_fill", 7.0, campaign="k4"), event("6", "c", "b", "2025-03-31", "click", 5.0, campaign="k5")]
    got = {r.campaign_id: (r.attributed_revenue, r.own_revenue) for r in engagement.revenue_attribution(staged_events(spark, rows)).collect()}
    assert got == {"k1": (Decimal("33.333333"), 0), "k2": (Decimal("33.333333") - Decimal("0.333333"), 0),
                   "k3": (Decimal("33.333334") - Decimal("0.333333") - Decimal("0.333334"), 99), "k4": (7, 7), "k5": (0, 0)}
    assert sum(a for a, _ in got.values()) == sum(o for _, o in got.values()) == 106


def test_sessions_end_after_a_gap_of_more_than_seven_days(spark):
    days = ["2025-01-01", "2025-01-08", "2025-01-15", "2025-01-23", "2025-01-23", None]
    rows = [event(str(i), "c", "a", d, "form_fill" if i == 3 else "click") for i, d in enumerate(days)]
    got = sorted(engagement.engagement_sessions(staged_events(spark, rows)).collect())
    assert [(str(r.session_start), str(r.session_end), r.total_events, r.conversions) for r in got] == [
        ("2025-01-01", "2025-01-15", 3, 0), ("2025-01-23", "2025-01-23", 2, 1)]


def test_sessions_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    rows = [event(str(i), "c", f"a{i % 300}", "2025-01-01") for i in range(1_000)]
    sessions = engagement.engagement_sessions(staged_events(spark, rows))
    assert sessions.rdd.getNumPartitions() == 20
    assert sorted(r.total_events for r in sessions.collect()) == [3] * 200 + [4] * 100


def test_funnel_steps_count_in_order_only(spark):
    paths = {
        "all on one day": [("impression", 0), ("meeting_booked", 0), ("form_fill", 0), ("click", 0)],
        "a later impression brings the meeting within 90 days": [("impression", 0), ("impression", 20), ("click", 30), ("form_fill", 80), ("meeting_booked", 110)],
        "the meeting is a day late": [("impression", 0), ("click", 10), ("impression", 20), ("form_fill", 80), ("meeting_booked", 91)],
        "the click comes first": [("click", 0), ("impression", 1), ("form_fill", 2)],
        "no impression": [("click", 0), ("form_fill", 2)],
    }
    rows = [event(f"{a}{i}", "c", a, dt.date(2025, 1, 1) + dt.timedelta(d), step) for a, path in paths.items() for i, (step, d) in enumerate(path)]
    rows.append(event("x", "other", "a", "2025-01-01", "click"))
    assert [tuple(r) for r in engagement.ordered_funnel_paths(staged_events(spark, rows)).collect()] == [("c", 4, 3, 3, 2)]


def test_retention_per_first_month(spark):
    rows = [event(f"{a}{d}", "c", a, d) for a, d in [("a", "2024-12-31"), ("a", "2025-02-01"), ("a", "2025-02-09"), ("b", "2024-12-01"), ("b", None)]]
    got = sorted(engagement.account_retention(staged_events(spark, rows)).collect())
    assert [tuple(r)[2:] for r in got] == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]


def test_events_outside_every_run(spark):
    day = dt.date.fromisoformat
    campaigns = staged_campaigns(spark, [
        ("k", "c", "email", "n", day("2025-01-10"), day("2025-01-20"), 1.0), ("k", "c", "email", "n", day("2025-01-10"), day("2025-01-12"), 1.0),
        ("k", "c", "email", "n", day("2025-02-01"), None, 1.0), ("bad", "c", "email", "n", day("2025-01-10"), day("2025-01-01"), 1.0)])
    dates = ["2025-01-09", "2025-01-10", "2025-01-20", "2025-01-21", "2025-03-01", None]
    rows = [event(f"{k}{d}", "c", "a", d, campaign=k) for k in ("k", "bad", "unknown") for d in dates] + [event("k2025-01-09", "c", "a", "2025-01-09", campaign="k")]
    got = sorted(r.event_id for r in diagnostics.events_outside_campaign_dates(staged_events(spark, rows), campaigns).collect())
    assert got == sorted([*(f"bad{d}" for d in dates if d), "k2025-01-09", "k2025-01-09", "k2025-01-21"])


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(3)
    # Made-up company names, some of them edited copies.
    names = ["".join(rng.choices("abcde ", k=rng.randint(1, 25))) for _ in range(60)] + ["ÉCOLE Nord", " école nord ", "ab", "AB", None, " "]
    names += [n[:i] + rng.choice("xyz") + n[i:] for n in names[:40] for i in [rng.randrange(len(n) + 1)]]
    rows = [(f"a{rng.randrange(90)}", n, None, None, rng.choice(["c1", "c2"])) for n in names for _ in range(2)]
    expected, of = set(), {}
    for account, name, _, _, client in rows:
        if (name or "").strip(" "):
            of.setdefault((client, name.strip(" ").lower()), set()).add(account)
    for (client, a), x in of.items():
        for (other, b), y in of.items():
            parts = [{n[i:i + 3] for i in range(max(len(n) - 2, 1))} for n in (a, b)]
            alike = len(parts[0] & parts[1]) / len(parts[0] | parts[1])
            if client == other and a.encode() <= b.encode() and alike >= 0.8 and len(x | y) > 1:
                expected.add((client, a, b, alike, len(x | y)))
    got = account_names.similar_account_names(staged_accounts(spark, rows)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(a != b for _, a, b, _, _ in expected)


def test_cost_percentiles_lie_within_a_hundredth_of_the_ranks(spark):
    rng = random.Random(4)
    costs = {None: [5.0], "email": [rng.paretovariate(0.5) for _ in range(20_000)], "google": [3.0, 1.0, 2.0]}
    rows = spark.createDataFrame([(c, v) for c, values in costs.items() for v in [*values, None]], "channel string, cost_per_meeting double")
    got = marts.cost_percentiles(rows).collect()
    assert len(got) == 3
    for r in got:
        values = costs[r.channel]
        n = len(values)
        assert r.campaign_rows == n and r.median_cost_per_meeting <= r.p90_cost_per_meeting
        for p, found in ((0.5, r.median_cost_per_meeting), (0.9, r.p90_cost_per_meeting)):
            error = max(1, 0.01 * n)
            assert sum(v <= found for v in values) >= p * n - error and sum(v >= found for v in values) >= (1 - p) * n - error
