"""Building every live mart, and what happens when an input fails."""

from __future__ import annotations

import os

import pytest

from tenantlens.operators.joins import materialize
from tenantlens.plans import build, event_totals, marts, trend
from tenantlens.plans.inputs import mart_path, staged
from tenantlens.sources import storage
from tenantlens.sources.schemas import RAW_ACCOUNTS, RAW_AD_SPEND, RAW_CAMPAIGNS
from tenantlens.sources.storage import read_table
from tests.conftest import event, raw_events


def _source(spark, folder, revenue=100.0):
    """A made-up source folder: a few events, campaigns and accounts."""
    os.makedirs(folder, exist_ok=True)
    events = [event(f"e{i}", "c1", f"a{i % 2}", f"2026-12-0{1 + i % 5}", "meeting_booked", revenue,
                    campaign="k1") for i in range(6)]
    raw_events(spark, events).write.mode("overwrite").parquet(f"{folder}/raw_events.parquet")
    spark.createDataFrame([("k1", "c1", "email", "Spring", None, None, 600.0)], RAW_CAMPAIGNS) \
        .write.mode("overwrite").parquet(f"{folder}/raw_campaigns.parquet")
    spark.createDataFrame([("a0", "Co", "Retail", 5, "c1"), ("a1", "Other", "Retail", 9, "c1")], RAW_ACCOUNTS) \
        .write.mode("overwrite").parquet(f"{folder}/raw_accounts.parquet")
    spark.createDataFrame([("k1", None, 10.0)], RAW_AD_SPEND) \
        .write.mode("overwrite").parquet(f"{folder}/raw_ad_spend.parquet")


def test_builds_every_mart_and_reports_rows(spark, scratch):
    src, store = f"{scratch}/src", f"{scratch}/store"
    _source(spark, src)
    got = {r.mart: r.rows for r in build.build_all_marts(spark, src, store).collect()}
    assert got == {"top_channels_per_client": 1, "account_engagement_trend": 2,
                   "account_engagement_trend_incremental": 2, "efficient_campaigns": 1, "top_accounts": 2}


def test_a_failed_input_writes_no_mart(spark, scratch):
    src, store = f"{scratch}/src", f"{scratch}/store"
    _source(spark, src)
    build.build_all_marts(spark, src, store)
    before = {m: sorted(spark.read.parquet(mart_path(spark, src, m, store)).collect()) for m in build.LIVE_MARTS}
    # Revenue too large for decimal(28,6): the staging cast fails under ANSI mode.
    _source(spark, src, revenue=1e30)
    with pytest.raises(build.MartBuildError):
        build.build_all_marts(spark, src, store)
    after = {m: sorted(spark.read.parquet(mart_path(spark, src, m, store)).collect()) for m in build.LIVE_MARTS}
    assert after == before


def test_a_failed_publish_is_reported_and_the_next_read_finishes_it(spark, scratch, monkeypatch):
    src, store = f"{scratch}/src", f"{scratch}/store"
    _source(spark, src)
    build.build_all_marts(spark, src, store)
    path = mart_path(spark, src, "top_accounts", store)
    before = sorted(read_table(spark, path).collect())
    original = storage._write

    def failing(df, target, *args):
        if target == path:
            # The old rows go first, as when Spark stops after it cleared the folder.
            original(df.limit(0), target, *args)
            raise RuntimeError("publish stopped")
        return original(df, target, *args)

    _source(spark, src, revenue=7.0)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_write", failing)
        with pytest.raises(build.MartBuildError, match="top_accounts"):
            build.build_all_marts(spark, src, store)
    assert spark.read.schema("client_id string").parquet(path).count() == 0
    after = sorted(read_table(spark, path).collect())
    assert len(after) == len(before) and [r.total_revenue_influenced for r in after] == [21, 21]


def test_marts_start_from_totals_and_not_from_the_events(spark, sf001):
    """The shared totals scan the events once, and give what the events give."""
    events, campaigns, accounts = (staged(spark, sf001, t) for t in ("raw_events", "raw_campaigns", "raw_accounts"))
    lazy = event_totals.event_totals(events)
    assert lazy._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    totals = materialize(lazy)
    by_campaign = event_totals.by_campaign(totals)
    pairs = [
        (marts.top_channels(event_totals.recent_revenue(by_campaign), campaigns), marts.top_channels_per_client(events, campaigns, marts.CHANNEL_AS_OF)),
        (marts.compare_campaigns(event_totals.meetings(by_campaign), campaigns), marts.efficient_campaigns(events, campaigns)),
        (marts.rank_accounts(event_totals.account_revenue(totals), accounts), marts.top_accounts(events, accounts)),
        (trend.with_previous(event_totals.events_by_month(totals)), trend.engagement_trend(events)),
    ]
    for shared, direct in pairs:
        assert not any("raw_events" in f for f in shared.inputFiles())
        assert shared.count() == direct.count() > 0 and shared.exceptAll(direct).isEmpty()


def test_marts_build_without_events(spark, scratch):
    src, store = f"{scratch}/src", f"{scratch}/store"
    _source(spark, src)
    raw_events(spark, []).write.mode("overwrite").parquet(f"{src}/raw_events.parquet")
    assert {r.mart: r.rows for r in build.build_all_marts(spark, src, store).collect()} == dict.fromkeys(build.LIVE_MARTS, 0)
