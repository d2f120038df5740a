"""The engagement trend, its incremental refresh and the replay backfill."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantlens.operators.incremental import DuplicateBatchKey, lookback_cutoff, sync_columns, upsert_merge
from tenantlens.plans import trend as T
from tenantlens.sources.schemas import TREND
from tenantlens.sources.storage import PartitionedTable, write_table
from tests.conftest import event, staged_events

UTC = dt.timezone.utc


def _month_rows(account, counts, client="c1", start_id=0):
    """Events of one account: counts[i] events in month i of 2025."""
    rows, n = [], start_id
    for i, c in enumerate(counts):
        for _ in range(c):
            rows.append(event(f"{account}-{n}", client, account, dt.date(2025, i + 1, 10)))
            n += 1
    return rows


def _prev_by_month(df, account="a1"):
    return [r.prev_month_events for r in df.where(f"account_id = '{account}'").orderBy("event_month").collect()]


def test_previous_month_is_the_previous_active_month(spark):
    rows = _month_rows("a1", [2, 0, 0, 5])
    got = T.engagement_trend(staged_events(spark, rows)).orderBy("event_month").collect()
    assert [(r.event_month.month, r.total_events, r.prev_month_events, r.mom_change) for r in got] == [
        (1, 2, None, None), (4, 5, 2, 3)]


def test_null_month_sorts_after_dated_months(spark):
    rows = _month_rows("a1", [2, 3]) + [event("n1", "c1", "a1", None)]
    got = T.engagement_trend(staged_events(spark, rows)).collect()
    null_row = [r for r in got if r.event_month is None][0]
    assert (null_row.total_events, null_row.prev_month_events) == (1, 3)


@pytest.mark.parametrize("mode, expected", [("seeded", [None, 2, 3, 1, 4]), ("window", [None, 2, None, 1, 4])])
def test_refresh_without_new_events(spark, scratch, mode, expected):
    events = staged_events(spark, _month_rows("a1", [2, 3, 1, 4, 2]))
    path = f"{scratch}/trend"
    full = T.refresh_trend(spark, events, path, mode)
    assert _prev_by_month(full) == [None, 2, 3, 1, 4]
    assert _prev_by_month(T.refresh_trend(spark, events, path, mode)) == expected


def test_a_rerun_from_monthly_counts_reads_no_events(spark, scratch):
    events = staged_events(spark, _month_rows("a1", [2, 1, 0, 0, 3]))
    counts = T.events_by_month(events)
    for mode in T.MODES:
        T.refresh_trend(spark, events, f"{scratch}/{mode}", mode)
        T.refresh_trend(spark, None, f"{scratch}/{mode}", mode, counts=counts)
        assert T.rerun_changes(spark, None, f"{scratch}/{mode}", mode, counts).count() == 0


def test_late_events_inside_and_outside_the_lookback(spark, scratch):
    base = _month_rows("a1", [2, 3, 1, 4, 2])
    path = f"{scratch}/trend"
    T.refresh_trend(spark, staged_events(spark, base), path)
    late = [event("late-feb", "c1", "a1", "2025-02-20"), event("late-mar", "c1", "a1", "2025-03-20")]
    got = T.refresh_trend(spark, staged_events(spark, base + late), path).orderBy("event_month").collect()
    assert [r.total_events for r in got] == [2, 3, 2, 4, 2]
    full = T.refresh_trend(spark, staged_events(spark, base + late), path, full_refresh=True)
    assert [r.total_events for r in full.orderBy("event_month").collect()] == [2, 4, 2, 4, 2]


def test_seed_can_be_any_age(spark, scratch):
    rows = _month_rows("a1", [2, 3, 1, 4, 2]) + _month_rows("a2", [7, 0, 0, 0, 1], start_id=100)
    path = f"{scratch}/trend"
    events = staged_events(spark, rows)
    T.refresh_trend(spark, events, path, "seeded")
    assert _prev_by_month(T.refresh_trend(spark, events, path, "seeded"), "a2") == [None, 7]
    wpath = f"{scratch}/window"
    T.refresh_trend(spark, events, wpath, "window")
    assert _prev_by_month(T.refresh_trend(spark, events, wpath, "window"), "a2") == [None, None]


def _restate(folder, count):
    """Put another count into the files of a stored month behind Spark's back."""
    for file in glob.glob(f"{folder}/*.parquet"):
        rows = pq.read_table(file, partitioning=None)
        at = rows.column_names.index("total_events")
        pq.write_table(rows.set_column(at, "total_events", pa.array([count] * len(rows), pa.int64())), file.replace("part-", "part-x"))
        os.remove(file)
        os.remove(os.path.join(folder, f".{os.path.basename(file)}.crc"))


def test_a_refresh_reads_no_month_before_its_cutoff(spark, scratch):
    rows = _month_rows("a1", [2, 3, 1, 4, 2, 5, 1, 2]) + _month_rows("a2", [7, 0, 0, 2, 0, 0, 1, 1], start_id=100)
    path = f"{scratch}/trend"

    def refreshed(last):
        events = staged_events(spark, [r for r in rows if r[3].month <= last])
        got = T.refresh_trend(spark, events, path)
        recent = F.month("event_month") >= 4
        return sorted(got.where(recent).collect()), sorted(T.engagement_trend(events).where(recent).collect())

    refreshed(6)
    for month in ("01", "03"):
        _restate(f"{path}/event_month=2025-{month}-01", 99)
    for last in (6, 7, 8, 8):  # the cutoff stays in April, and then moves on
        got, expected = refreshed(last)
        assert got == expected
    # After a write by other means the seeds come from the stored rows again.
    write_table(T.trend_table(spark, path).read().withColumn("total_events", F.col("total_events") + 10), path, partition_by="event_month")
    assert _prev_by_month(T.refresh_trend(spark, staged_events(spark, rows), path), "a1")[5] == 12


def test_stored_rows_absent_from_the_batch_stay(spark, scratch):
    rows = _month_rows("a1", [2, 3, 1, 4, 2])
    path = f"{scratch}/trend"
    T.refresh_trend(spark, staged_events(spark, rows), path)
    without_april = [r for r in rows if r[3].month != 4]
    got = T.refresh_trend(spark, staged_events(spark, without_april), path).orderBy("event_month").collect()
    assert [(r.event_month.month, r.total_events) for r in got] == [(1, 2), (2, 3), (3, 1), (4, 4), (5, 2)]


def test_empty_stored_table_gives_the_full_build(spark, scratch):
    path = f"{scratch}/trend"
    T.refresh_trend(spark, staged_events(spark, []), path)
    events = staged_events(spark, _month_rows("a1", [2, 3, 1]))
    cut = lookback_cutoff(T.trend_table(spark, path).read()).first()
    assert (cut.latest_month, cut.cutoff) == (None, dt.date(1900, 1, 1))
    got = T.refresh_trend(spark, events, path)
    assert sorted(got.collect()) == sorted(T.engagement_trend(events).collect())


def test_sync_columns_adds_nulls_and_drops_removed(spark):
    target = spark.createDataFrame([(1, "x", "y")], "k int, a string, b string")
    batch_schema = spark.createDataFrame([], "k int, b string, c long").schema
    got = sync_columns(target, batch_schema)
    assert got.columns == ["k", "b", "c"] and got.collect()[0].asDict() == {"k": 1, "b": "y", "c": None}


def test_merge_refuses_a_batch_with_a_repeated_key(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    batch = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(DuplicateBatchKey):
        upsert_merge(target, batch, ["k"])


def test_interrupted_publish_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    rows = _month_rows("a1", [2, 3, 1, 4, 2])
    late = [event("late", "c1", "a1", "2025-05-02")]
    clean, broken = f"{scratch}/clean", f"{scratch}/broken"
    for path in (clean, broken):
        T.refresh_trend(spark, staged_events(spark, rows), path)
    expected = sorted(T.refresh_trend(spark, staged_events(spark, rows + late), clean).collect())

    calls = {"n": 0}
    original = PartitionedTable._publish

    def failing(self, pending):
        calls["n"] += 1
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(PartitionedTable, "_publish", failing)
    with pytest.raises(RuntimeError):
        T.refresh_trend(spark, staged_events(spark, rows + late), broken)
    monkeypatch.setattr(PartitionedTable, "_publish", original)
    got = sorted(T.refresh_trend(spark, staged_events(spark, rows + late), broken).collect())
    assert calls["n"] == 1 and got == expected


# -- brute-force model of the seeded refresh -----------------------------------

def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def _model_trend(counts: dict) -> dict:
    out, by_account = {}, {}
    for (c, a, m), n in counts.items():
        by_account.setdefault((c, a), []).append((m, n))
    for (c, a), months in by_account.items():
        months.sort(key=lambda x: (x[0] is None, x[0] or dt.date.min))
        prev = None
        for m, n in months:
            out[(c, a, m)] = (n, prev)
            prev = n
    return out


def _model_counts(events, since=None):
    counts = {}
    for e in events:
        d = e["date"]
        if since is not None and (d is None or d < since):
            continue
        key = (e["client"], e["account"], d.replace(day=1) if d else None)
        counts[key] = counts.get(key, 0) + 1
    return counts


def _model_refresh(stored, events):
    if stored is None:
        return _model_trend(_model_counts(events))
    dated = [k[2] for k in stored if k[2] is not None]
    cutoff = _add_months(max(dated), -2) if dated else dt.date(1900, 1, 1)
    batch = _model_trend(_model_counts(events, cutoff))
    for (c, a, m), (n, prev) in list(batch.items()):
        if prev is None:
            older = [(k[2], v[0]) for k, v in stored.items()
                     if k[0] == c and k[1] == a and k[2] is not None and k[2] < cutoff]
            if older:
                batch[(c, a, m)] = (n, max(older)[1])
    result = {k: v for k, v in stored.items() if k not in batch}
    result.update(batch)
    return result


def test_backfill_matches_a_month_by_month_replay(spark, scratch):
    rng = random.Random(7)
    events, rows = [], []
    for i in range(400):
        loaded = dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=rng.randrange(0, 240))
        lateness = rng.choice([0, 0, 0, 3, 40, 150])
        date = (loaded - dt.timedelta(days=lateness)).date() if rng.random() > 0.03 else None
        e = {"client": rng.choice(["c1", "c2"]), "account": f"a{rng.randrange(12)}", "date": date,
             "loaded": loaded}
        events.append(e)
        rows.append(event(f"e{i}", e["client"], e["account"], date, loaded=loaded))
    stored = None
    first = min(e["loaded"] for e in events).date().replace(day=1)
    last = max(e["loaded"] for e in events).date().replace(day=1)
    month = first
    while month <= last:
        until = dt.datetime.combine(_add_months(month, 1), dt.time(), UTC)
        stored = _model_refresh(stored, [e for e in events if e["loaded"] < until])
        month = _add_months(month, 1)
    got = T.backfill_trend(spark, staged_events(spark, rows), f"{scratch}/backfill").collect()
    assert {(r.client_id, r.account_id, r.event_month): (r.total_events, r.prev_month_events) for r in got} == stored
    assert all(r.mom_change == (None if r.prev_month_events is None else r.total_events - r.prev_month_events)
               for r in got)


def test_partitioned_publish_round_trips_and_keeps_other_months(spark, scratch):
    rows = _month_rows("a1", [2, 3, 1]) + [event("n", "c1", "a1", None)]
    trend = T.engagement_trend(staged_events(spark, rows))
    path = f"{scratch}/published"
    back = T.publish_partitioned(trend, path)
    assert back.columns == TREND.fieldNames() and back.schema == TREND
    assert sorted(back.collect(), key=str) == sorted(trend.collect(), key=str)
    table = PartitionedTable(spark, path, "event_month", T.ACCOUNT_KEYS, TREND)
    one = trend.where("event_month = date'2025-02-01'").withColumn("total_events", trend.total_events * 10)
    table.replace_partitions(one)
    got = {r.event_month: r.total_events for r in table.read().collect()}
    assert got == {dt.date(2025, 1, 1): 2, dt.date(2025, 2, 1): 30, dt.date(2025, 3, 1): 1, None: 1}


@pytest.mark.parametrize("mode", T.MODES)
def test_a_rerun_after_a_stop_keeps_the_cutoff(spark, scratch, monkeypatch, mode):
    rows = [event(f"e{m}{i}", "c1", "a1", f"2025-{m:02d}-05") for m in range(1, 7) for i in range(m)]
    later = rows + [event(f"n{m}", "c1", "a1", f"2025-{m:02d}-09") for m in (7, 8, 9)]
    whole, broken = f"{scratch}/whole", f"{scratch}/broken"
    for path in (whole, broken):
        T.refresh_trend(spark, staged_events(spark, rows), path, mode)
    expected = sorted(T.refresh_trend(spark, staged_events(spark, later), whole, mode).collect())
    original = PartitionedTable._publish
    monkeypatch.setattr(PartitionedTable, "_publish", lambda self, pending: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        T.refresh_trend(spark, staged_events(spark, later), broken, mode)
    monkeypatch.setattr(PartitionedTable, "_publish", original)
    assert sorted(T.refresh_trend(spark, staged_events(spark, later), broken, mode).collect()) == expected


def test_a_backfill_counts_the_events_once(spark, scratch, monkeypatch):
    def again(*_):
        raise AssertionError("a refresh read the events again")

    monkeypatch.setattr(T, "recompute_batch", again)
    # a1 rests for ten months, longer than seeds are kept; a2 has events in every month.
    months = [("a1", 1), ("a1", 1), ("a1", 12)] + [("a2", m) for m in range(1, 13) for _ in range(m)]
    rows = [event(f"e{i}", "c1", account, f"2025-{m:02d}-05", loaded=dt.datetime(2025, m, 6, tzinfo=UTC))
            for i, (account, m) in enumerate(months)]
    got = T.backfill_trend(spark, staged_events(spark, rows), f"{scratch}/backfill")
    assert _prev_by_month(got) == [None, 2]
    assert _prev_by_month(got, "a2") == [None, *range(1, 12)]


def test_a_backfill_without_events_is_empty(spark, scratch):
    assert T.backfill_trend(spark, staged_events(spark, []), f"{scratch}/backfill").collect() == []


def test_approximate_accounts_stay_within_five_percent(spark):
    # 4,000 small groups of 1 to 20 accounts and one group of 30,000.
    small = spark.range(4000).selectExpr("concat('c', id) client_id", "explode(sequence(0, id % 20)) n")
    large = spark.range(30_000).selectExpr("'big' client_id", "id n")
    events = small.unionByName(large).selectExpr("client_id", "concat(client_id, '-', n) account_id", "date'2025-01-02' event_date")
    exact = events.groupBy("client_id").agg({"account_id": "count"}).withColumnRenamed("count(account_id)", "n")
    off = T.approx_engaged_accounts(events).join(exact, "client_id").where("abs(engaged_accounts_estimate - n) > 0.05 * n")
    assert off.count() == 0
