"""Diagnostics of the raw and staged data.

Each job lists or counts the rows that make a mart wrong or a data test
fail: unusable revenue, odd dates, unknown or foreign keys, duplicates and
rows dropped by staging.  Where a diagnostic needs the large event table
twice, the first pass reduces it to the few offending keys, and the second
pass joins the events to those keys broadcast once their size is checked,
so the event table itself is never shuffled in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import utc_date
from tenantlens.operators.joins import broadcast_if_small
from tenantlens.operators.staging import (
    STAGERS,
    null_key_profile,
    quarantined_rows,
    with_staged_views,
)
from tenantlens.plans.inputs import mart_path, raw, staged
from tenantlens.sources.schemas import CONVERSION_TYPES, EVENT_TYPES, RAW_SCHEMAS, REQUIRED_KEYS
from tenantlens.sources.storage import read_table, write_table
from tenantlens.plans.marts import SUM_MONEY


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- row filters on staged events ----------------------------------------------

def negative_revenue_events(events: DataFrame) -> DataFrame:
    """Staged rows with influenced revenue below zero."""
    return events.where(F.col("revenue_influenced") < 0)


def revenue_on_non_conversions(events: DataFrame) -> DataFrame:
    """Staged rows with revenue (zero included) whose type is not exactly a
    conversion type, or is NULL."""
    not_conversion = F.col("event_type").isNull() | ~F.col("event_type").isin(*CONVERSION_TYPES)
    return events.where(F.col("revenue_influenced").isNotNull() & not_conversion)


def future_dated_events(events: DataFrame) -> DataFrame:
    """Staged rows dated after the UTC calendar day they landed."""
    return events.where(F.col("event_date") > utc_date("loaded_at"))


def null_event_dates(events: DataFrame) -> DataFrame:
    """Staged rows without an event date."""
    return events.where(F.col("event_date").isNull())


def unaccepted_event_types(raw_events: DataFrame) -> DataFrame:
    """Non-NULL raw event types that are not exactly a funnel step, with row counts."""
    return (
        raw_events.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# -- unknown keys --------------------------------------------------------------

def _unknown_key(events: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    per_key = events.groupBy("client_id", key).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("revenue_influenced").cast(SUM_MONEY).alias("revenue"),
    )
    known = dimension.select(key).distinct()
    return per_key.join(known, key, "left_anti").select("client_id", key, "events", "revenue")


def events_with_unknown_campaign(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per event client and campaign id: staged events whose campaign id
    matches no staged campaign, with their revenue."""
    return _unknown_key(events, campaigns, "campaign_id")


def events_with_unknown_account(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per event client and account id: staged events whose account id
    matches no staged account, with their revenue."""
    return _unknown_key(events, accounts, "account_id")


def spend_for_unknown_campaigns(ad_spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend booked under campaign ids that match no staged campaign."""
    per_campaign = ad_spend.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("spend_rows"),
        F.sum("spend_amount").cast(SUM_MONEY).alias("total_spend"),
        F.min("spend_date").alias("first_spend_date"),
        F.max("spend_date").alias("last_spend_date"),
    )
    return per_campaign.join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_anti")


# -- tenant mismatches ---------------------------------------------------------

def _mismatch_side(events: DataFrame, dimension: DataFrame, key: str, side: str) -> DataFrame:
    event_pairs = events.select(key, "client_id").distinct()
    owner_pairs = dimension.select(key, F.col("client_id").alias("other_client_id")).distinct()
    foreign = event_pairs.join(owner_pairs, key).where(F.col("client_id") != F.col("other_client_id"))
    foreign = broadcast_if_small(foreign)
    return events.select("event_id", "client_id", key).join(foreign, [key, "client_id"]).select(
        "event_id", "client_id", F.lit(side).alias("side"), "other_client_id"
    )


def event_client_mismatches(events: DataFrame, campaigns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (event, client, side, other client) where an event's tenant
    differs from the tenant of a matching campaign or account row."""
    return _union([
        _mismatch_side(events, campaigns, "campaign_id", "campaign"),
        _mismatch_side(events, accounts, "account_id", "account"),
    ]).distinct()


# -- duplicates ----------------------------------------------------------------

def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each non-NULL ``key`` on two or more rows: ``rows`` and the number of
    distinct rows among them over all columns (NULLs equal).

    The key alone is counted first; only the rows of repeated keys are then
    compared over all columns, so the full-width shuffle covers the
    duplicates instead of the whole table.
    """
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    repeated = broadcast_if_small(repeated)
    dup_rows = df.join(repeated.select(key), key, "left_semi")
    versions = dup_rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    distinct = versions.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return repeated.join(distinct, key).select(key, "rows", "distinct_rows")


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids on two or more staged rows, with their distinct versions."""
    return duplicate_keys(events, "event_id")


def duplicate_dimension_keys(campaigns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Campaign and account keys on two or more staged rows."""
    parts = []
    for name, df, key in (("stage_campaigns", campaigns, "campaign_id"), ("stage_accounts", accounts, "account_id")):
        parts.append(duplicate_keys(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "rows", "distinct_rows"
        ))
    return _union(parts)


# -- quarantine ----------------------------------------------------------------

def events_outside_campaign_dates(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events dated outside every run of their campaign.

    Each campaign row is a run from start to end date, both included and open
    where NULL.  Undated events and those of unknown campaigns are left out.
    A campaign's runs travel as one array: first only the widest of equal starts.
    """
    open_start, open_end = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    runs = campaigns.groupBy("campaign_id", F.coalesce("start_date", open_start).alias("first")).agg(
        F.max(F.coalesce("end_date", open_end)).alias("last"))
    runs = runs.groupBy("campaign_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    inside = F.exists("runs", lambda run: F.col("event_date").between(run["first"], run["last"]))
    return events.where("event_date is not null").join(runs, "campaign_id").where(~inside).select(*events.columns)


def quarantine_null_key_rows(spark: SparkSession, raw_tables: dict, quarantine_dir: str) -> DataFrame:
    """Store the raw rows each staging step drops, unchanged, in one
    quarantine table per source, and count them per set of missing ids."""
    profiles = []
    for table, df in raw_tables.items():
        path = f"{quarantine_dir.rstrip('/')}/{table}"
        write_table(quarantined_rows(df, table), path)
        stored = read_table(spark, path, RAW_SCHEMAS[table])
        profiles.append(null_key_profile(stored, table))
    return _union(profiles)


# -- jobs over a source folder -------------------------------------------------

def events_outside_campaign_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_outside_campaign_dates(staged(spark, source_dir, "raw_events"), staged(spark, source_dir, "raw_campaigns"))



def _events(spark, source_dir):
    return staged(spark, source_dir, "raw_events")


def negative_revenue_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_revenue_events(_events(spark, source_dir))


def revenue_on_non_conversions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_on_non_conversions(_events(spark, source_dir))


def future_dated_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return future_dated_events(_events(spark, source_dir))


def null_event_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_event_dates(_events(spark, source_dir))


def unaccepted_event_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unaccepted_event_types(raw(spark, source_dir, "raw_events"))


def events_with_unknown_campaign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_with_unknown_campaign(_events(spark, source_dir), staged(spark, source_dir, "raw_campaigns"))


def events_with_unknown_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_with_unknown_account(_events(spark, source_dir), staged(spark, source_dir, "raw_accounts"))


def spend_for_unknown_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_for_unknown_campaigns(staged(spark, source_dir, "raw_ad_spend"),
                                       staged(spark, source_dir, "raw_campaigns"))


def event_client_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_client_mismatches(_events(spark, source_dir), staged(spark, source_dir, "raw_campaigns"),
                                   staged(spark, source_dir, "raw_accounts"))


def duplicate_event_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_event_ids(_events(spark, source_dir))


def duplicate_dimension_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_dimension_keys(staged(spark, source_dir, "raw_campaigns"),
                                    staged(spark, source_dir, "raw_accounts"))


def quarantine_null_key_rows_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    tables = {t: raw(spark, source_dir, t) for t in STAGERS}
    return quarantine_null_key_rows(spark, tables, mart_path(spark, source_dir, "quarantine", store))


# -- reference SQL over the raw tables ---------------------------------------

NEGATIVE_REVENUE_EVENTS_SQL = with_staged_views("select * from stage_events where revenue_influenced < 0")
REVENUE_ON_NON_CONVERSIONS_SQL = with_staged_views("""
select * from stage_events
where revenue_influenced is not null
  and (event_type is null or event_type not in ('form_fill', 'meeting_booked'))""")
FUTURE_DATED_EVENTS_SQL = with_staged_views("""
select * from stage_events where event_date > cast(timezone('UTC', loaded_at) as date)""")
NULL_EVENT_DATES_SQL = with_staged_views("select * from stage_events where event_date is null")
UNACCEPTED_EVENT_TYPES_SQL = """
select event_type, count(*) as rows from raw_events
where event_type is not null and event_type not in ('impression', 'click', 'form_fill', 'meeting_booked')
group by event_type"""
EVENTS_WITH_UNKNOWN_CAMPAIGN_SQL = with_staged_views("""
select client_id, campaign_id, count(*) as events, sum(revenue_influenced) as revenue
from stage_events e
where not exists (select 1 from stage_campaigns c where c.campaign_id = e.campaign_id)
group by client_id, campaign_id""")
EVENTS_WITH_UNKNOWN_ACCOUNT_SQL = with_staged_views("""
select client_id, account_id, count(*) as events, sum(revenue_influenced) as revenue
from stage_events e
where not exists (select 1 from stage_accounts a where a.account_id = e.account_id)
group by client_id, account_id""")
SPEND_FOR_UNKNOWN_CAMPAIGNS_SQL = with_staged_views("""
select campaign_id, count(*) as spend_rows, sum(spend_amount) as total_spend,
       min(spend_date) as first_spend_date, max(spend_date) as last_spend_date
from stage_ad_spend s
where not exists (select 1 from stage_campaigns c where c.campaign_id = s.campaign_id)
group by campaign_id""")
EVENT_CLIENT_MISMATCHES_SQL = with_staged_views("""
select distinct e.event_id, e.client_id, 'campaign' as side, c.client_id as other_client_id
from stage_events e join stage_campaigns c on e.campaign_id = c.campaign_id
where e.client_id <> c.client_id
union
select distinct e.event_id, e.client_id, 'account' as side, a.client_id as other_client_id
from stage_events e join stage_accounts a on e.account_id = a.account_id
where e.client_id <> a.client_id""")
DUPLICATE_EVENT_IDS_SQL = with_staged_views("""
select event_id, count(*) as rows, count(distinct (event_id, campaign_id, client_id, event_date, event_type,
       account_id, revenue_influenced, loaded_at)) as distinct_rows
from stage_events group by event_id having count(*) > 1""")
DUPLICATE_DIMENSION_KEYS_SQL = with_staged_views("""
select 'stage_campaigns' as table_name, campaign_id as key_value, count(*) as rows,
       count(distinct (campaign_id, client_id, channel, campaign_name, start_date, end_date, budget)) as distinct_rows
from stage_campaigns group by campaign_id having count(*) > 1
union all
select 'stage_accounts' as table_name, account_id as key_value, count(*) as rows,
       count(distinct (account_id, account_name, industry, employee_count, client_id)) as distinct_rows
from stage_accounts group by account_id having count(*) > 1""")


def _missing_sql(table: str) -> str:
    keys = REQUIRED_KEYS[table]
    listed = ", ".join(f"case when {k} is null then '{k}' end" for k in keys)
    any_null = " or ".join(f"{k} is null" for k in keys)
    return (f"select '{table}' as table_name, concat_ws(',', {listed}) as missing_columns, "
            f"count(*) as rows_dropped from {table} where {any_null} group by 2")


QUARANTINE_NULL_KEY_ROWS_SQL = "\nunion all\n".join(_missing_sql(t) for t in STAGERS)
EVENTS_OUTSIDE_CAMPAIGN_DATES_SQL = with_staged_views("""
select * from stage_events e
where event_date is not null and campaign_id in (select campaign_id from stage_campaigns)
  and not exists (select 1 from stage_campaigns c where c.campaign_id = e.campaign_id
                  and (c.start_date is null or e.event_date >= c.start_date)
                  and (c.end_date is null or e.event_date <= c.end_date))""")
