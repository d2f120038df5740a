"""Staging: typed, null-key-filtered views of the raw tables.

Staging only casts and drops rows whose required ids are NULL.  It does not
deduplicate, trim, fold case or check enums; those problems stay visible to
the diagnostics and the data tests.  The key filters are plain IS NOT NULL
predicates, so they reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import cast_money
from tenantlens.sources.schemas import REQUIRED_KEYS


def all_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def any_missing(keys) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose every key column is non-NULL (an empty string is present)."""
    return df.where(all_present(keys))


def stage_events(raw: DataFrame) -> DataFrame:
    """Events with all four ids present; revenue as decimal(28,6)."""
    return drop_null_keys(raw, REQUIRED_KEYS["raw_events"]).select(
        "event_id",
        "campaign_id",
        "client_id",
        F.col("event_date").cast("date").alias("event_date"),
        "event_type",
        "account_id",
        cast_money("revenue_influenced").alias("revenue_influenced"),
        "loaded_at",
    )


def stage_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with both ids present; dates as dates, budget as decimal(28,6)."""
    return drop_null_keys(raw, REQUIRED_KEYS["raw_campaigns"]).select(
        "campaign_id",
        "client_id",
        "channel",
        "campaign_name",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        cast_money("budget").alias("budget"),
    )


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Accounts with both ids present; head count as an int."""
    return drop_null_keys(raw, REQUIRED_KEYS["raw_accounts"]).select(
        "account_id",
        "account_name",
        "industry",
        F.col("employee_count").cast("int").alias("employee_count"),
        "client_id",
    )


def stage_ad_spend(raw: DataFrame) -> DataFrame:
    """Daily spend rows that name a campaign; amount as decimal(28,6)."""
    return drop_null_keys(raw, REQUIRED_KEYS["raw_ad_spend"]).select(
        "campaign_id",
        F.col("spend_date").cast("date").alias("spend_date"),
        cast_money("spend_amount").alias("spend_amount"),
    )


STAGERS = {
    "raw_events": stage_events,
    "raw_campaigns": stage_campaigns,
    "raw_accounts": stage_accounts,
    "raw_ad_spend": stage_ad_spend,
}


def quarantined_rows(raw: DataFrame, table: str) -> DataFrame:
    """The raw rows that staging drops, unchanged."""
    return raw.where(any_missing(REQUIRED_KEYS[table]))


def missing_columns(table: str) -> Column:
    """Comma-joined names of the required ids that are NULL, in declared order."""
    keys = REQUIRED_KEYS[table]
    return F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])


def null_key_profile(raw: DataFrame, table: str) -> DataFrame:
    """Rows dropped by staging per set of missing ids:
    table_name, missing_columns, rows_dropped."""
    return (
        quarantined_rows(raw, table)
        .groupBy(missing_columns(table).alias("missing_columns"))
        .agg(F.count(F.lit(1)).alias("rows_dropped"))
        .select(F.lit(table).alias("table_name"), "missing_columns", "rows_dropped")
    )


# Reference SQL of the four staged views, as common table expressions over
# the raw tables; the reference queries of the marts start from these.
STAGED_VIEWS_SQL = """
stage_events as (
    select event_id, campaign_id, client_id, event_date, event_type, account_id,
           cast(revenue_influenced as decimal(28,6)) as revenue_influenced, loaded_at
    from raw_events
    where event_id is not null and campaign_id is not null
      and client_id is not null and account_id is not null
),
stage_campaigns as (
    select campaign_id, client_id, channel, campaign_name, start_date, end_date,
           cast(budget as decimal(28,6)) as budget
    from raw_campaigns
    where campaign_id is not null and client_id is not null
),
stage_accounts as (
    select account_id, account_name, industry, cast(employee_count as integer) as employee_count, client_id
    from raw_accounts
    where account_id is not null and client_id is not null
),
stage_ad_spend as (
    select campaign_id, spend_date, cast(spend_amount as decimal(28,6)) as spend_amount
    from raw_ad_spend
    where campaign_id is not null
)"""


def with_staged_views(query: str, ctes: str | None = None) -> str:
    """A reference query over the raw tables that may name the staged views;
    ``ctes`` adds further common table expressions before ``query``."""
    parts = [STAGED_VIEWS_SQL.strip()] + ([ctes.strip()] if ctes else [])
    return "with " + ",\n".join(parts) + "\n" + query.strip()


STAGE_EVENTS_SQL = with_staged_views("select * from stage_events")
STAGE_CAMPAIGNS_SQL = with_staged_views("select * from stage_campaigns")
STAGE_ACCOUNTS_SQL = with_staged_views("select * from stage_accounts")
STAGE_AD_SPEND_SQL = with_staged_views("select * from stage_ad_spend")
