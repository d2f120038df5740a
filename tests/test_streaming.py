"""Streaming staging and the continuously maintained trend."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tenantlens.operators.staging import stage_events
from tenantlens.plans import trend as T
from tenantlens.streaming.engagement_trend import TrendStreamWriter, stream_account_engagement_trend
from tests.conftest import event, raw_events

UTC = dt.timezone.utc


def _landing_rows():
    """Made-up events landing over three days, some late and some without ids."""
    rows = []
    for i in range(60):
        loaded = dt.datetime(2025, 6, 1 + i % 3, 8, tzinfo=UTC)
        month = 1 + (i * 7) % 6
        rows.append(event(f"e{i}", f"c{i % 2}", f"a{i % 5}", dt.date(2025, month, 3), loaded=loaded))
    rows.append(event("e0", "c0", "a0", "2025-01-03", loaded=dt.datetime(2025, 6, 3, 9, tzinfo=UTC)))
    rows.append(event("late", "c1", "a1", "2023-02-02", loaded=dt.datetime(2025, 6, 3, 9, tzinfo=UTC)))
    rows.append(event("nodate", "c1", "a1", None, loaded=dt.datetime(2025, 6, 2, 9, tzinfo=UTC)))
    rows.append(event("noid", "c1", None, "2025-02-02", loaded=dt.datetime(2025, 6, 2, 9, tzinfo=UTC)))
    return rows


def _land(spark, work, folder, rows, prefix="events"):
    """Write one Parquet file per landing day into ``folder``, oldest first."""
    df = raw_events(spark, rows)
    days = sorted({r[7].date() for r in rows})
    os.makedirs(folder, exist_ok=True)
    for day in days:
        src = os.path.join(work, f"{prefix}-{day}")
        df.where(df.loaded_at.cast("date") == day).coalesce(1).write.parquet(src)
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, name), os.path.join(folder, f"{prefix}-{day}.parquet"))
    return days


def test_stream_trend_equals_batch_trend_across_restarts(spark, scratch):
    rows = _landing_rows()
    landing = os.path.join(scratch, "landing")
    first, later = rows[:40], rows[40:]
    _land(spark, scratch, landing, first)
    trend_path = os.path.join(scratch, "trend")
    quarantine = os.path.join(scratch, "quarantine")
    got = stream_account_engagement_trend(spark, landing, trend_path, quarantine, 1)
    assert sorted(got.collect(), key=str) == sorted(
        T.engagement_trend(stage_events(raw_events(spark, first))).collect(), key=str)
    _land(spark, scratch, landing, later, prefix="later")
    got = stream_account_engagement_trend(spark, landing, trend_path, quarantine, 1)
    expected = T.engagement_trend(stage_events(raw_events(spark, rows)))
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    rows = _landing_rows()
    batch = raw_events(spark, rows)
    writer = TrendStreamWriter(os.path.join(scratch, "trend"), os.path.join(scratch, "quarantine"), "stream-1")
    writer(batch, 0)
    writer(batch, 0)
    got = T.trend_table(spark, os.path.join(scratch, "trend")).read().collect()
    assert sorted(got, key=str) == sorted(T.engagement_trend(stage_events(batch)).collect(), key=str)
    single = {(r.client_id, r.account_id, r.event_month): r.total_events for r in got}
    writer(batch, 1)
    doubled = {(r.client_id, r.account_id, r.event_month): r.total_events for r in
               T.trend_table(spark, os.path.join(scratch, "trend")).read().collect()}
    assert doubled == {k: 2 * v for k, v in single.items()}


def test_a_new_checkpoint_folder_builds_the_trend_anew(spark, scratch):
    rows = _landing_rows()
    trend, quarantine = os.path.join(scratch, "trend"), os.path.join(scratch, "quarantine")
    TrendStreamWriter(trend, quarantine, "stream-1")(raw_events(spark, rows[:30]), 0)
    # The second stream starts over: its first batch has the old file and a new one.
    second = TrendStreamWriter(trend, quarantine, "stream-2")
    second(raw_events(spark, rows), 0)
    got = T.trend_table(spark, trend).read().collect()
    assert sorted(got, key=str) == sorted(T.engagement_trend(stage_events(raw_events(spark, rows))).collect(), key=str)
    with pytest.raises(ValueError, match="another stream"):
        TrendStreamWriter(trend, quarantine, "stream-3")(raw_events(spark, rows), 4)
