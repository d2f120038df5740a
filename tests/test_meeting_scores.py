"""Meeting scores: accounts that keep booking rank above others, and later events change nothing."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans.activity import current_events
from tenantlens.plans.meeting_scores import CUTOFF, DAYS, MEETING, account_meeting_scores, account_meeting_scores_job
from tenantlens.plans.inputs import staged
from tests.conftest import event, raw_events, staged_events


def _scores(df):
    return {(r.client_id, r.account_id): r.score for r in df.collect()}


def test_accounts_that_book_regularly_rank_first(spark):
    # Made-up accounts: even ones book a meeting each month, odd ones only see impressions.
    days = [CUTOFF - dt.timedelta(days=30 * m + 1) for m in range(12)]
    rows = [event(f"e{a}_{i}", "A", f"a{a}", day.isoformat(), "impression" if a % 2 else MEETING)
            for a in range(20) for i, day in enumerate(days)]
    rows += [event("new", "A", "new", (CUTOFF - dt.timedelta(days=1)).isoformat()),
             event("later", "A", "later", CUTOFF.isoformat()), event("undated", "A", "undated", None)]
    got = _scores(account_meeting_scores(staged_events(spark, rows)))
    assert set(got) == {("A", f"a{a}") for a in range(20)} | {("A", "new")}
    assert all(0 <= s <= 1 for s in got.values())
    assert min(got["A", f"a{a}"] for a in range(0, 20, 2)) > max(got["A", f"a{a}"] for a in range(1, 20, 2))


def test_nothing_to_learn_from(spark):
    recent = (CUTOFF - dt.timedelta(days=5)).isoformat()
    old = (CUTOFF - dt.timedelta(days=DAYS + 5)).isoformat()
    assert _scores(account_meeting_scores(staged_events(spark, [event("e", "A", "a", recent, MEETING)]))) == {("A", "a"): 0.0}
    assert _scores(account_meeting_scores(staged_events(spark, [event("e", "A", "a", old, "click")]))) == {("A", "a"): 0.0}
    assert _scores(account_meeting_scores(staged_events(spark, []))) == {}


def test_rows_that_land_after_the_cutoff_change_no_score(spark, scratch):
    at = lambda day: dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    day = lambda back: CUTOFF - dt.timedelta(days=back)
    rows = [event(f"e{a}_{b}", "A", f"a{a}", day(b).isoformat(), MEETING if a < 3 else "click", loaded=at(day(b)))
            for a in range(6) for b in (10, 100, 200)]
    late = [event("e5_10", "A", "a5", day(10).isoformat(), MEETING, loaded=at(CUTOFF)),
            event("late", "A", "late", day(10).isoformat(), MEETING, loaded=at(CUTOFF))]
    raw_events(spark, rows).write.parquet(f"{scratch}/a/raw_events.parquet")
    raw_events(spark, rows + late).write.parquet(f"{scratch}/b/raw_events.parquet")
    a, b = (_scores(account_meeting_scores_job(spark, f"{scratch}/{name}")) for name in "ab")
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_scores_rank_the_accounts_that_book_later(spark, sf001):
    scores = _scores(account_meeting_scores_job(spark, sf001))
    until = CUTOFF + dt.timedelta(days=DAYS)
    later = current_events(staged(spark, sf001, "raw_events")).where(f"event_type = '{MEETING}'")
    booked = {(r.client_id, r.account_id) for r in later.where(later.event_date.between(CUTOFF, until - dt.timedelta(days=1))).collect()}
    yes, no = [s for k, s in scores.items() if k in booked], [s for k, s in scores.items() if k not in booked]
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert right >= 0.6, right
