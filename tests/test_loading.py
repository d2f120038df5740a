"""Loading landing files with declared schemas, and staging."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tenantlens.operators.staging import null_key_profile, stage_events
from tenantlens.plans.loading import load_raw_events, load_seed_tables
from tenantlens.sources.loaders import SchemaMismatch, load_raw, parquet_column_sets
from tenantlens.sources.schemas import RAW_ACCOUNTS, RAW_AD_SPEND, RAW_EVENTS
from tests.conftest import event, raw_events

HEADER = "event_id,campaign_id,client_id,event_date,event_type,account_id,revenue_influenced,loaded_at"


def _write(path, text, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return path


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_empty_fields_are_null_with_either_line_end(spark, scratch, newline):
    # Made-up landing rows for the test, including a non-ASCII client name.
    text = (HEADER + "\n"
            "e1,k1,cliënt_1,2025-01-02,click,a1,,2025-01-02 10:00:00\n"
            "e2,,c2,,,a2,12.5,2025-01-03T11:00:00Z\n"
            "e1,k1,cliënt_1,2025-01-02,click,a1,,2025-01-02 10:00:00\n")
    path = _write(os.path.join(scratch, "events.csv"), text, newline)
    rows = load_raw_events(spark, path, os.path.join(scratch, "raw_events")).collect()
    assert len(rows) == 3
    e2 = [r for r in rows if r.event_id == "e2"][0]
    assert (e2.campaign_id, e2.event_date, e2.event_type, e2.revenue_influenced) == (None, None, None, 12.5)
    assert [r.client_id for r in rows if r.event_id == "e1"] == ["cliënt_1", "cliënt_1"]
    e1 = [r for r in rows if r.event_id == "e1"][0]
    # Timestamps without a zone are UTC; collected values are local wall-clock times.
    assert e1.loaded_at.timestamp() == dt.datetime(2025, 1, 2, 10, 0, tzinfo=dt.timezone.utc).timestamp()
    assert e2.loaded_at.timestamp() == dt.datetime(2025, 1, 3, 11, 0, tzinfo=dt.timezone.utc).timestamp()


def test_csv_trailing_empty_last_field_is_null(spark, scratch):
    text = ("account_id,account_name,industry,employee_count,client_id\r\n"
            "a1,Co,Retail,12,c1\r\n"
            "a2,Other,Retail,7,\r\n")
    path = _write(os.path.join(scratch, "accounts.csv"), text)
    rows = {r.account_id: r.client_id for r in load_raw(spark, path, RAW_ACCOUNTS).collect()}
    assert rows == {"a1": "c1", "a2": None}


def test_csv_unparseable_value_fails(spark, scratch):
    path = _write(os.path.join(scratch, "bad.csv"),
                  HEADER + "\ne1,k1,c1,2025-13-45,click,a1,,2025-01-02 10:00:00\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw(spark, path, RAW_EVENTS).collect()


def test_csv_column_mismatch_fails(spark, scratch):
    path = _write(os.path.join(scratch, "cols.csv"),
                  HEADER.replace("account_id", "acct") + "\ne1,k1,c1,2025-01-02,click,a1,,2025-01-02 10:00:00\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw(spark, path, RAW_EVENTS).collect()


def test_parquet_schema_mismatch_fails(spark, scratch):
    path = os.path.join(scratch, "events.parquet")
    raw_events(spark, [event("e1", "c1", "a1", "2025-01-02")]).drop("loaded_at").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_raw(spark, path, RAW_EVENTS)


def test_seed_tables_report_rows_loaded(spark, scratch):
    camp = _write(os.path.join(scratch, "c.csv"),
                  "campaign_id,client_id,channel,campaign_name,start_date,end_date,budget\n"
                  "k1,c1,email, spaced ,2025-01-01,2025-02-01,100\nk1,c1,email, spaced ,2025-01-01,2025-02-01,100\n"
                  ",,,,,,\n")
    acc = _write(os.path.join(scratch, "a.csv"), "account_id,account_name,industry,employee_count,client_id\n"
                                                   "a1,Co,Retail,3,c1\n")
    got = {r.table_name: r.rows_loaded for r in
           load_seed_tables(spark, camp, acc, os.path.join(scratch, "raw"), "csv").collect()}
    assert got == {"raw_campaigns": 3, "raw_accounts": 1}


def test_staging_drops_only_null_keys(spark):
    rows = [event("e1", "c1", "a1", "2025-01-02", "Click", 1.234567891),
            event("e1", "c1", "a1", "2025-01-02", "Click", 1.234567891),
            event("e2", "c1", "a1", None),
            event("e3", "c1", None, "2025-01-02"),
            event("", "c1", "a1", "2025-01-02"),
            event(None, None, "a1", "2025-01-02")]
    raw = raw_events(spark, rows)
    staged = stage_events(raw).collect()
    assert sorted(r.event_id for r in staged) == ["", "e1", "e1", "e2"]
    assert str([r for r in staged if r.event_id == "e1"][0].revenue_influenced) == "1.234568"
    profile = {r.missing_columns: r.rows_dropped for r in null_key_profile(raw, "raw_events").collect()}
    assert profile == {"account_id": 1, "event_id,client_id": 1}


def test_one_parquet_file_missing_a_column_fails_the_load(spark, scratch):
    folder = os.path.join(scratch, "spend")
    os.makedirs(folder)
    full = pa.table({"campaign_id": ["k1"], "spend_date": pa.array([dt.date(2025, 1, 1)]), "spend_amount": [1.0]})
    pq.write_table(full, os.path.join(folder, "a.parquet"))
    pq.write_table(full.drop(["spend_amount"]), os.path.join(folder, "b.parquet"))
    with pytest.raises(SchemaMismatch, match="b.parquet"):
        load_raw(spark, folder, RAW_AD_SPEND)
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    pq.write_table(full, os.path.join(good, "a.parquet"))
    pq.write_table(full, os.path.join(good, "c.parquet"))
    assert load_raw(spark, good, RAW_AD_SPEND).count() == 2


def test_parquet_files_are_checked_without_their_content(spark, scratch):
    folder = os.path.join(scratch, "odd [name] {x}")
    os.makedirs(folder)
    pq.write_table(pa.table({"a": [1], "b": [2]}), os.path.join(folder, "a b.parquet"))
    pq.write_table(pa.table({"a": [1]}), os.path.join(folder, "c[1].parquet"))
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "10")
    try:
        found = parquet_column_sets(spark, scratch)
    finally:
        spark.conf.unset(limit)
    assert {names: os.path.basename(file) for names, file in found.items()} == {
        frozenset("ab"): "a b.parquet", frozenset("a"): "c[1].parquet"}


def test_the_check_takes_as_many_jobs_for_many_files(spark, scratch):
    def jobs(name, files):
        os.makedirs(f"{scratch}/{name}")
        for i in range(files):
            pq.write_table(pa.table({"a": [i]}), f"{scratch}/{name}/{i}.parquet")
        spark.sparkContext.setJobGroup(name, name)
        assert set(parquet_column_sets(spark, f"{scratch}/{name}")) == {frozenset("a")}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs("many", 40) == jobs("few", 2)


ACCOUNT_HEADER = "account_id,account_name,industry,employee_count,client_id\n"


def test_quoted_csv_text_loads_unchanged(spark, scratch):
    # Made-up names with what free text may hold.
    names = ['Say "hi" now', 'A "b", c', "back\\slash\\", "two\nlines", "Zoë, Ltd"]
    text = ACCOUNT_HEADER + "".join(f'a{i},"{n.replace(chr(34), chr(34) * 2)}",Retail,3,c1\n' for i, n in enumerate(names))
    path = _write(os.path.join(scratch, "a.csv"), text)
    assert [r.account_name for r in load_raw(spark, path, RAW_ACCOUNTS).orderBy("account_id").collect()] == names


@pytest.mark.parametrize("date", ["2025", "2025-01-01 garbage"])
def test_half_a_date_fails_the_load(spark, scratch, date):
    path = _write(os.path.join(scratch, "s.csv"), f"campaign_id,spend_date,spend_amount\nk1,{date},1.0\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw(spark, path, RAW_AD_SPEND).collect()


def test_a_failed_load_keeps_both_seed_tables(spark, scratch):
    camp = _write(os.path.join(scratch, "c.csv"), "campaign_id,client_id,channel,campaign_name,start_date,end_date,budget\n"
                                                    "k1,c1,email,Spring,2025-01-01,2025-02-01,100\n")
    acc = _write(os.path.join(scratch, "a.csv"), ACCOUNT_HEADER + "a1,Co,Retail,3,c1\n")
    target = os.path.join(scratch, "raw")
    load_seed_tables(spark, camp, acc, target, "csv").collect()
    _write(camp, open(camp).read() + "k2,c1,email,Summer,2025-01-01,2025-02-01,100\n")
    _write(acc, ACCOUNT_HEADER + "a1,Co,Retail,many,c1\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_seed_tables(spark, camp, acc, target, "csv")
    assert spark.read.parquet(f"{target}/raw_campaigns").count() == 1
    assert spark.read.parquet(f"{target}/raw_accounts").count() == 1
