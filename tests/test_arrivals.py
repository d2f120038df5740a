"""Arrival delays on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from tenantlens.plans.arrivals import event_arrival_delays
from tests.conftest import event, staged_events


def test_months_of_waiting_are_calendar_months_in_utc(spark):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    events = staged_events(spark, [
        event("e1", "A", "a", "2025-01-31", loaded=at("2025-01-31T23:59:59")),
        event("e2", "A", "a", "2025-01-31", loaded=at("2025-02-01T00:00:00")),
        event("e2", "A", "a", "2025-01-31", loaded=at("2025-02-01T00:00:00")),
        event("e3", "B", "b", "2025-01-01", loaded=at("2026-01-31T12:00:00")),
        event("e4", "B", "b", "2025-03-01", loaded=at("2025-02-28T12:00:00")),
        event("e5", "B", "b", None)])
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert sorted(map(tuple, event_arrival_delays(events).collect())) == [
        (january, 0, 1, 1, 0.25), (january, 1, 2, 3, 0.75), (january, 12, 1, 4, 1.0), (march, -1, 1, 1, 1.0)]
    assert event_arrival_delays(events.limit(0)).collect() == []
