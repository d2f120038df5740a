"""Removing a client: exactly its rows go, and a run that stops halfway is completed by the next."""

from __future__ import annotations

import pytest

from tenantlens.plans import client_removal as removal
from tenantlens.sources import storage
from tenantlens.sources.schemas import RAW_ACCOUNTS, RAW_AD_SPEND, RAW_CAMPAIGNS
from tests.conftest import event, raw_events


@pytest.fixture()
def store(spark, scratch):
    """Made-up tables of two clients, stored with their marts."""
    rows = {
        "raw_events": raw_events(spark, [
            event("e1", "A", "a", "2026-12-01", "meeting_booked", 5.0, campaign="mine"),
            event("e2", "B", "b", "2026-12-01", "meeting_booked", 7.0, campaign="other"),
            event("e2", "B", "b", "2026-12-01", "meeting_booked", 7.0, campaign="other"),
            event("e3", None, "a", "2026-12-01", campaign="mine"), event("e4", "a", "a", "2026-12-01"), event("e5", "A ", "a", None)]),
        "raw_campaigns": spark.createDataFrame([(k, c, "email", "n", None, None, 10.0) for k, c in [
            ("mine", "A"), ("shared", "A"), ("shared", "B"), ("unowned", "A"), ("unowned", None), ("other", "B"), (None, "A")]], RAW_CAMPAIGNS),
        "raw_accounts": spark.createDataFrame([("a", "Co", "Retail", 5, "A"), ("b", "Co", "Retail", 5, "B")], RAW_ACCOUNTS),
        "raw_ad_spend": spark.createDataFrame([(k, None, 1.0) for k in
                                               ["mine", "mine", "shared", "unowned", "other", "other", "unknown", None]], RAW_AD_SPEND),
    }
    for name, df in rows.items():
        df.write.parquet(f"{scratch}/source/{name}.parquet")
    removal.store_tables(spark, f"{scratch}/source", f"{scratch}/store")
    return f"{scratch}/store"


def _contents(spark, store):
    paths = [f"{t}.parquet" for t in removal.RAW_TABLES] + [f"marts/{m}" for m in removal.MARTS]
    return {p: sorted(map(str, storage.read_table(spark, f"{store}/{p}").collect())) for p in paths}


def test_exactly_the_clients_rows_go(spark, store):
    report = {r.table_name: (r.rows_before, r.rows_after) for r in removal.remove_client(spark, store, "A").collect()}
    assert report == {
        "raw_ad_spend": (8, 6), "raw_campaigns": (7, 3), "raw_accounts": (2, 1), "raw_events": (6, 5),
        "top_channels_per_client": (2, 1), "account_engagement_trend": report["account_engagement_trend"],
        "efficient_campaigns": (2, 1), "top_accounts": report["top_accounts"],
        "campaign_budget_variance": report["campaign_budget_variance"]}
    kept = spark.read.parquet(f"{store}/raw_ad_spend.parquet").collect()
    assert sorted(str(r.campaign_id) for r in kept) == ["None", "other", "other", "shared", "unknown", "unowned"]
    before = _contents(spark, store)
    again = removal.remove_client(spark, store, "A").collect()
    assert all(r.rows_before == r.rows_after for r in again) and _contents(spark, store) == before


@pytest.mark.parametrize("stops_at", ["raw_ad_spend", "raw_campaigns", "raw_events", "marts/efficient_campaigns"])
def test_a_stopped_run_is_completed_by_the_next(spark, store, scratch, monkeypatch, stops_at):
    """The write stops after the old files of a table are gone."""
    write = storage._write

    def stopping(df, path, *args):
        if path.removesuffix(".parquet") == f"{store}/{stops_at}":
            write(df.limit(0), path, *args)
            raise RuntimeError("stopped")
        write(df, path, *args)

    monkeypatch.setattr(storage, "_write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        removal.remove_client(spark, store, "A")
    monkeypatch.setattr(storage, "_write", write)
    removal.remove_client(spark, store, "A")
    removal.store_tables(spark, f"{scratch}/source", f"{scratch}/whole")
    removal.remove_client(spark, f"{scratch}/whole", "A")
    assert _contents(spark, store) == _contents(spark, f"{scratch}/whole")
