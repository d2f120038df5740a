"""The building blocks of the marts, each runnable on its own.

Every job here applies one filter, join, aggregate, window, scalar
expression, data-test check or storage step of the marts to the tables of a
source folder, so each step can be inspected and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import (
    as_of_date,
    budget_status,
    cast_money,
    date_literal,
    month_start,
    period_change,
    ratio,
    safe_ratio,
    shift_months,
)
from tenantlens.operators.checks import (
    check_non_negative,
    check_not_null,
    check_relationships,
    check_unique,
    check_unique_combination,
)
from tenantlens.operators.incremental import lookback_cutoff
from tenantlens.operators.ranking import number_within, rank_within, top_k_exact, top_k_with_ties
from tenantlens.operators.staging import drop_null_keys, stage_ad_spend, with_staged_views
from tenantlens.plans import marts, trend
from tenantlens.plans.inputs import mart_path, publish, raw, staged
from tenantlens.plans.loading import stage_view
from tenantlens.sources.schemas import CONVERSION_TYPES, REQUIRED_KEYS, TREND
from tenantlens.sources.storage import PartitionedTable

AS_OF = marts.CHANNEL_AS_OF
DAYS = marts.CHANNEL_DAYS
START = marts.ACCOUNTS_START_DATE


def _events(spark, d):
    return staged(spark, d, "raw_events")


# -- sources and sinks ---------------------------------------------------------

def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw events table scanned with its declared schema."""
    return raw(spark, source_dir, "raw_events")


def publish_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged campaigns exposed as the session view ``stage_campaigns``."""
    return stage_view(spark, raw(spark, source_dir, "raw_campaigns"), "raw_campaigns")


def write_staged_accounts(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The staged accounts stored as a table, replaced in full, and read back."""
    accounts = staged(spark, source_dir, "raw_accounts")
    return publish(accounts, mart_path(spark, source_dir, "stage_accounts_table", store))


def overwrite_partitions(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store the trend by month, then replace only its latest three dated
    months with rows recomputed from the events; other months stay as stored."""
    events = _events(spark, source_dir)
    full = trend.engagement_trend(events)
    table = PartitionedTable(spark, mart_path(spark, source_dir, "trend_partition_overwrite", store),
                             "event_month", trend.ACCOUNT_KEYS, TREND)
    table.replace(full)
    cutoff = lookback_cutoff(table.read()).first()["cutoff"]
    table.replace_partitions(full.where(F.col("event_month") >= date_literal(cutoff)))
    return table.read()


# -- projections and filters ---------------------------------------------------

def project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged event column plus its calendar month."""
    return _events(spark, source_dir).select("*", month_start("event_date").alias("event_month"))


def drop_null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events whose four ids are all present, uncast."""
    return drop_null_keys(raw(spark, source_dir, "raw_events"), REQUIRED_KEYS["raw_events"])


def filter_meetings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events of type exactly 'meeting_booked'."""
    return _events(spark, source_dir).where(F.col("event_type") == "meeting_booked")


def filter_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events of a revenue-bearing type."""
    return _events(spark, source_dir).where(F.col("event_type").isin(*CONVERSION_TYPES))


def filter_trailing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events dated on or after the as-of date minus 90 days."""
    return _events(spark, source_dir).where(F.col("event_date") >= F.date_sub(as_of_date(AS_OF), DAYS))


def filter_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events dated on or after the top-accounts start date."""
    return _events(spark, source_dir).where(F.col("event_date") >= date_literal(START))


# -- joins -------------------------------------------------------------------

def join_event_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing conversions with the channel of every matching campaign row;
    unmatched events keep a NULL channel."""
    recent = filter_trailing_days(spark, source_dir).where(F.col("event_type").isin(*CONVERSION_TYPES))
    campaigns = staged(spark, source_dir, "raw_campaigns").select("campaign_id", "channel")
    return recent.join(campaigns, "campaign_id", "left").select("client_id", "channel", "revenue_influenced")


def join_meetings_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meeting counts matched on campaign id, with keys from the campaign side."""
    return marts.campaign_costs(marts.meetings_by_campaign(_events(spark, source_dir)), staged(spark, source_dir, "raw_campaigns")).drop(
        "cost_per_meeting")


def join_event_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events since the start date with every matching account row; the
    client is the account's and unmatched events are dropped."""
    events = filter_since(spark, source_dir).drop("client_id")
    accounts = staged(spark, source_dir, "raw_accounts").select("client_id", "account_id", "account_name", "industry")
    return events.join(accounts, "account_id", "inner").select(
        "client_id", "account_id", "account_name", "industry", "event_id", "revenue_influenced")


# -- aggregations --------------------------------------------------------------

def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing conversion revenue per client and channel."""
    return marts.channel_revenue(_events(spark, source_dir), staged(spark, source_dir, "raw_campaigns"), AS_OF, DAYS)


def meetings_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked meetings per event client and campaign."""
    return marts.meetings_by_campaign(_events(spark, source_dir))


def events_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows per client, account and month."""
    return trend.events_by_month(_events(spark, source_dir))


def revenue_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, events and revenue per event per account since the start date."""
    return marts.account_revenue(_events(spark, source_dir), staged(spark, source_dir, "raw_accounts"), START)


def latest_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest dated month of the engagement trend (NULL when none)."""
    return trend.engagement_trend(_events(spark, source_dir)).agg(F.max("event_month").alias("latest_month"))


# -- windows and top-k -----------------------------------------------------------

def number_within_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account numbered within its client by revenue, with no cut."""
    order = [F.desc_nulls_last("total_revenue_influenced"), F.asc_nulls_first("account_id"),
             F.asc_nulls_first("account_name"), F.asc_nulls_first("industry")]
    return number_within(revenue_by_account(spark, source_dir), ["client_id"], order, "account_rank")


def previous_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The engagement trend: each month beside the previous active month."""
    return trend.engagement_trend(_events(spark, source_dir))


def peer_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign costs beside their client-and-channel mean."""
    return marts.efficient_campaigns(_events(spark, source_dir), staged(spark, source_dir, "raw_campaigns"))


def top_k_with_ties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channels ranked at most three per client, ties kept."""
    return top_k_with_ties(revenue_by_channel(spark, source_dir), ["client_id"], "total_revenue_influenced", 3,
                           "channel_rank")


def top_k_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most ten accounts per client by revenue."""
    order = [F.desc_nulls_last("total_revenue_influenced"), F.asc_nulls_first("account_id"),
             F.asc_nulls_first("account_name"), F.asc_nulls_first("industry")]
    return top_k_exact(revenue_by_account(spark, source_dir), ["client_id"], order, 10, "account_rank")


def rank_within_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every channel ranked within its client by trailing revenue."""
    return rank_within(revenue_by_channel(spark, source_dir), ["client_id"], "total_revenue_influenced",
                       "channel_rank")


# -- scalar expressions ----------------------------------------------------------

def cast_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign run dates as dates."""
    return raw(spark, source_dir, "raw_campaigns").select(
        "campaign_id", F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"))


def cast_money_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event revenue as decimal(28,6)."""
    return raw(spark, source_dir, "raw_events").select(
        "event_id", cast_money("revenue_influenced").alias("revenue_influenced"))


def cast_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw account head counts as integers."""
    return raw(spark, source_dir, "raw_accounts").select(
        "account_id", F.col("employee_count").cast("int").alias("employee_count"))


def month_start_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged event's date and the first day of its month."""
    return _events(spark, source_dir).select("event_id", "event_date",
                                             month_start("event_date").alias("event_month"))


def shift_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged event's date 90 days earlier and later."""
    return _events(spark, source_dir).select(
        "event_id", "event_date", F.date_sub("event_date", DAYS).alias("days_before"),
        F.date_add("event_date", DAYS).alias("days_after"))


def shift_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event month and the month two calendar months earlier."""
    return events_by_month(spark, source_dir).select(
        "client_id", "account_id", "event_month", shift_months("event_month", -2).alias("two_months_before"))


def as_of_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing conversions with their age in days at the as-of date."""
    return filter_trailing_days(spark, source_dir).where(F.col("event_type").isin(*CONVERSION_TYPES)).select(
        "event_id", "event_date", F.datediff(as_of_date(AS_OF), F.col("event_date")).alias("days_before_as_of"))


def coalesce_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend's latest month and its lookback cutoff, which falls back to
    1900-01-01 when there is no dated month."""
    return lookback_cutoff(trend.engagement_trend(_events(spark, source_dir)))


def ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget per booked meeting of each campaign row with meetings."""
    costs = join_meetings_campaign(spark, source_dir)
    return costs.select("campaign_id", "budget", "meetings_booked",
                        ratio("budget", "meetings_booked").alias("cost_per_meeting"))


def safe_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per event of each account, NULL-safe on the divisor."""
    return revenue_by_account(spark, source_dir).select(
        "client_id", "account_id", "total_revenue_influenced", "total_events",
        safe_ratio("total_revenue_influenced", "total_events").alias("revenue_per_event"))


def period_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trend month's change against the previous active month."""
    t = previous_period(spark, source_dir)
    return t.select("client_id", "account_id", "event_month",
                    period_change("total_events", "prev_month_events").alias("mom_change"))


def budget_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's budget variance and its under- or over-budget label."""
    v = marts.campaign_budget_variance(staged(spark, source_dir, "raw_campaigns"),
                                       stage_ad_spend(raw(spark, source_dir, "raw_ad_spend")))
    return v.select("campaign_id", "variance", budget_status("variance").alias("status"))


# -- data-test checks ------------------------------------------------------------

def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events without an event date."""
    return check_not_null(_events(spark, source_dir), "event_date")


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids on more than one staged row, with their row counts."""
    return check_unique(_events(spark, source_dir), "event_id")


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Efficient-campaign rows whose campaign id has no staged campaign."""
    return check_relationships(peer_average(spark, source_dir), "campaign_id",
                               staged(spark, source_dir, "raw_campaigns"), "campaign_id")


def check_unique_combination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """(client, campaign) pairs on more than one efficient-campaign row."""
    return check_unique_combination(peer_average(spark, source_dir), ["client_id", "campaign_id"])


def check_non_negative_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged campaigns with a budget below zero."""
    return check_non_negative(staged(spark, source_dir, "raw_campaigns"), "budget")


def refresh_table(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the stored incremental trend (built in full when none exists)."""
    return trend.incremental_trend_job(spark, source_dir, store)


# -- reference SQL over the raw tables ---------------------------------------

_MONTH = "cast(date_trunc('month', event_date) as date)"

SCAN_TABLE_SQL = "select * from raw_events"
PUBLISH_VIEW_SQL = with_staged_views("select * from stage_campaigns")
WRITE_TABLE_SQL = with_staged_views("select * from stage_accounts")
PROJECT_SQL = with_staged_views(f"select *, {_MONTH} as event_month from stage_events")
DROP_NULL_KEY_ROWS_SQL = """
select * from raw_events
where event_id is not null and campaign_id is not null and client_id is not null and account_id is not null"""
FILTER_MEETINGS_SQL = with_staged_views("select * from stage_events where event_type = 'meeting_booked'")
FILTER_CONVERSIONS_SQL = with_staged_views(
    "select * from stage_events where event_type in ('form_fill', 'meeting_booked')")
FILTER_TRAILING_DAYS_SQL = with_staged_views(
    "select * from stage_events where event_date >= cast(date '2026-12-31' - interval 90 day as date)")
FILTER_SINCE_SQL = with_staged_views("select * from stage_events where event_date >= date '2024-01-01'")
JOIN_EVENT_CHANNEL_SQL = with_staged_views("""
select e.client_id, c.channel, e.revenue_influenced
from stage_events e left join stage_campaigns c on e.campaign_id = c.campaign_id
where e.event_date >= cast(date '2026-12-31' - interval 90 day as date)
  and e.event_type in ('form_fill', 'meeting_booked')""")
JOIN_MEETINGS_CAMPAIGN_SQL = with_staged_views(
    "select client_id, campaign_id, campaign_name, channel, budget, meetings_booked from costs",
    marts.CAMPAIGN_COSTS_CTES)
JOIN_EVENT_ACCOUNT_SQL = with_staged_views("""
select a.client_id, e.account_id, a.account_name, a.industry, e.event_id, e.revenue_influenced
from stage_events e join stage_accounts a on e.account_id = a.account_id
where e.event_date >= date '2024-01-01'""")
REVENUE_BY_CHANNEL_SQL = with_staged_views("select * from by_channel", marts.CHANNEL_REVENUE_CTES)
MEETINGS_BY_CAMPAIGN_SQL = with_staged_views("""
select client_id, campaign_id, count(*) as meetings_booked
from stage_events where event_type = 'meeting_booked' group by client_id, campaign_id""")
EVENTS_BY_MONTH_SQL = with_staged_views(f"""
select client_id, account_id, {_MONTH} as event_month, count(event_id) as total_events
from stage_events group by client_id, account_id, {_MONTH}""")
_ACCOUNT_REVENUE_CTE = """
account_revenue as (
    select a.client_id, e.account_id, a.account_name, a.industry,
           sum(e.revenue_influenced) as total_revenue_influenced,
           count(*) as total_events,
           cast(sum(e.revenue_influenced) as double) / count(*) as revenue_per_event
    from stage_events e join stage_accounts a on e.account_id = a.account_id
    where e.event_date >= date '2024-01-01'
    group by a.client_id, e.account_id, a.account_name, a.industry
)"""
REVENUE_BY_ACCOUNT_SQL = with_staged_views("select * from account_revenue", _ACCOUNT_REVENUE_CTE)
LATEST_MONTH_SQL = with_staged_views(f"select max({_MONTH}) as latest_month from stage_events")
NUMBER_WITHIN_SQL = with_staged_views("""
select *, row_number() over (
    partition by client_id
    order by total_revenue_influenced desc nulls last, account_id asc nulls first,
             account_name asc nulls first, industry asc nulls first) as account_rank
from account_revenue""", _ACCOUNT_REVENUE_CTE)
CAST_DATE_SQL = "select campaign_id, start_date, end_date from raw_campaigns"
CAST_MONEY_SQL = "select event_id, cast(revenue_influenced as decimal(28,6)) as revenue_influenced from raw_events"
CAST_INT_SQL = "select account_id, cast(employee_count as integer) as employee_count from raw_accounts"
MONTH_START_SQL = with_staged_views(f"select event_id, event_date, {_MONTH} as event_month from stage_events")
SHIFT_DAYS_SQL = with_staged_views("""
select event_id, event_date, cast(event_date - interval 90 day as date) as days_before,
       cast(event_date + interval 90 day as date) as days_after
from stage_events""")
SHIFT_MONTHS_SQL = with_staged_views(f"""
select client_id, account_id, event_month, cast(event_month - interval 2 month as date) as two_months_before
from (select distinct client_id, account_id, {_MONTH} as event_month from stage_events) m""")
AS_OF_DATE_SQL = with_staged_views("""
select event_id, event_date, datediff('day', event_date, date '2026-12-31') as days_before_as_of
from stage_events
where event_date >= cast(date '2026-12-31' - interval 90 day as date)
  and event_type in ('form_fill', 'meeting_booked')""")
COALESCE_DEFAULT_SQL = with_staged_views(f"""
select max({_MONTH}) as latest_month,
       coalesce(cast(max({_MONTH}) - interval 2 month as date), date '1900-01-01') as cutoff
from stage_events""")
RATIO_SQL = with_staged_views("select campaign_id, budget, meetings_booked, cost_per_meeting from costs",
                              marts.CAMPAIGN_COSTS_CTES)
SAFE_RATIO_SQL = with_staged_views(
    "select client_id, account_id, total_revenue_influenced, total_events, revenue_per_event from account_revenue",
    _ACCOUNT_REVENUE_CTE)
PERIOD_CHANGE_SQL = with_staged_views("select client_id, account_id, event_month, mom_change from trend",
                                      trend.TREND_CTES)
BUDGET_STATUS_SQL = with_staged_views("select campaign_id, variance, status from labelled",
                                      marts.BUDGET_VARIANCE_CTES)
CHECK_NOT_NULL_SQL = with_staged_views("select * from stage_events where event_date is null")
CHECK_UNIQUE_SQL = with_staged_views("""
select event_id, count(*) as rows from stage_events where event_id is not null
group by event_id having count(*) > 1""")
_EFFICIENT_CTE = marts.CAMPAIGN_COSTS_CTES.strip() + """,
efficient as (
    select *, avg(cost_per_meeting) over (partition by client_id, channel) as avg_cost_per_meeting_for_channel
    from costs
)"""
CHECK_RELATIONSHIPS_SQL = with_staged_views("""
select * from efficient x
where x.campaign_id is not null
  and not exists (select 1 from stage_campaigns c where c.campaign_id = x.campaign_id)""", _EFFICIENT_CTE)
CHECK_UNIQUE_COMBINATION_SQL = with_staged_views("""
select client_id, campaign_id, count(*) as rows from efficient
group by client_id, campaign_id having count(*) > 1""", _EFFICIENT_CTE)
CHECK_NON_NEGATIVE_SQL = with_staged_views("select * from stage_campaigns where budget < 0")
