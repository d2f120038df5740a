"""Properties of the refresh and the marts on generated made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tenantlens.plans import marts
from tenantlens.plans import trend as T
from tests.conftest import event, staged_accounts, staged_campaigns, staged_events

UTC = dt.timezone.utc


def _events(seed: int, n: int = 300, months: int = 8):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        date = dt.date(2025, 1 + rng.randrange(months), 1 + rng.randrange(28))
        kind = rng.choice(["impression", "click", "form_fill", "meeting_booked"])
        revenue = round(rng.uniform(0, 900), 2) if kind in ("form_fill", "meeting_booked") else None
        rows.append(event(f"e{i}", f"c{rng.randrange(3)}", f"a{rng.randrange(15)}", date, kind, revenue,
                          campaign=f"k{rng.randrange(6)}",
                          loaded=dt.datetime.combine(date, dt.time(12), UTC)))
    return rows


def _as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_seeded_refresh_equals_full_build_for_late_rows_inside_the_lookback(spark, scratch, seed):
    rows = _events(seed)
    rng = random.Random(seed)
    # Late rows dated in the last three months, arriving after the first build.
    late = [event(f"late{i}", f"c{rng.randrange(3)}", f"a{rng.randrange(20)}",
                  dt.date(2025, 6 + rng.randrange(3), 1 + rng.randrange(28))) for i in range(40)]
    path = f"{scratch}/trend"
    T.refresh_trend(spark, staged_events(spark, rows), path)
    refreshed = T.refresh_trend(spark, staged_events(spark, rows + late), path)
    assert _as_set(refreshed) == _as_set(T.engagement_trend(staged_events(spark, rows + late)))


@pytest.mark.parametrize("mode", ["seeded", "window"])
def test_refreshing_twice_equals_refreshing_once(spark, scratch, mode):
    rows = _events(11)
    events = staged_events(spark, rows)
    path = f"{scratch}/trend"
    T.refresh_trend(spark, staged_events(spark, rows[:200]), path, mode)
    once = _as_set(T.refresh_trend(spark, events, path, mode))
    twice = _as_set(T.refresh_trend(spark, events, path, mode))
    assert once == twice


def test_input_order_and_partition_count_do_not_matter(spark):
    rows = _events(5, n=400)
    campaigns = staged_campaigns(spark, [(f"k{i}", f"c{i % 3}", ["email", "google", "display"][i % 3], "n", None,
                                          None, 100.0 * (i + 1)) for i in range(6)])
    accounts = staged_accounts(spark, [(f"a{i}", f"Co {i}", "Retail", i, f"c{i % 3}") for i in range(15)])
    shuffled = list(rows)
    random.Random(9).shuffle(shuffled)
    results = []
    for order, parts in ((rows, 1), (shuffled, 7), (list(reversed(rows)), 13)):
        ev = staged_events(spark, order).repartition(parts)
        results.append((
            _as_set(marts.top_channels_per_client(ev, campaigns, as_of="2025-08-31")),
            _as_set(marts.efficient_campaigns(ev, campaigns)),
            _as_set(marts.top_accounts(ev, accounts, "2025-01-01", 5)),
            _as_set(T.engagement_trend(ev)),
        ))
    assert results[0] == results[1] == results[2]
