"""Reports on how accounts, campaigns and channels perform.

Each report reduces the events or the ad spend to one row per key before it
joins anything, so only those rows are shuffled for the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import as_of_date, month_start, safe_ratio
from tenantlens.operators.joins import dealt_by
from tenantlens.operators.staging import with_staged_views
from tenantlens.plans.inputs import staged
from tenantlens.plans.marts import CHANNEL_AS_OF, CHANNEL_DAYS, SUM_MONEY
from tenantlens.sources.schemas import CONVERSION_TYPES, EVENT_TYPES


def current_events(events: DataFrame) -> DataFrame:
    """The latest delivery of every event id, as a whole row.

    Different rows that landed at the same time are ordered by date, revenue,
    type, campaign, client and account, NULL lowest.  Few ids repeat, so the rows
    are dealt to tasks by id before they are grouped.
    """
    order = ["loaded_at", "event_date", "revenue_influenced", "event_type", "campaign_id", "client_id", "account_id"]
    latest = dealt_by(events, "event_id").groupBy("event_id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("event_id", "latest.*").select(*events.columns)


def account_journey(events: DataFrame) -> DataFrame:
    """When each client's account first reached each funnel step, the furthest
    step it reached, and the days from its first dated step to its first meeting.

    Events of other types are ignored.  An undated event counts for the
    furthest step only.
    """
    dates = ["first_impression_date", "first_click_date", "first_form_fill_date", "first_meeting_date"]
    steps = F.array(*map(F.lit, EVENT_TYPES))
    reached = (
        events.where(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("client_id", "account_id")
        .agg(*[F.min(F.when(F.col("event_type") == step, F.col("event_date"))).alias(name)
               for step, name in zip(EVENT_TYPES, dates)],
             F.max(F.array_position(steps, F.col("event_type"))).cast("int").alias("furthest"))
    )
    return reached.select(
        "client_id", "account_id", *dates,
        F.element_at(steps, F.col("furthest")).alias("furthest_step"),
        F.date_diff("first_meeting_date", F.least(*dates)).alias("days_to_meeting"),
    )


def channel_performance_by_month(events: DataFrame, campaigns: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Funnel steps, influenced revenue and ad spend per client, channel and month.

    Client and channel are those of the campaign; a campaign listed under
    several counts for each of them, and unknown campaigns are left out.  NULL
    dates form a NULL month.
    """
    counts = dict(zip(EVENT_TYPES, ["impressions", "clicks", "form_fills", "meetings_booked"]))
    money = ["revenue_influenced", "actual_spend"]
    by_campaign = events.groupBy("campaign_id", month_start("event_date").alias("month")).agg(
        *[F.count_if(F.col("event_type") == step).alias(name) for step, name in counts.items()],
        F.sum(F.when(F.col("event_type").isin(*CONVERSION_TYPES), F.col("revenue_influenced")))
        .cast(SUM_MONEY).alias("revenue_influenced"))
    spend = ad_spend.groupBy("campaign_id", month_start("spend_date").alias("month")).agg(
        F.sum("spend_amount").cast(SUM_MONEY).alias("actual_spend"))
    owners = campaigns.select("campaign_id", "client_id", "channel").distinct()
    totals = (
        by_campaign.unionByName(spend, allowMissingColumns=True).join(owners, "campaign_id")
        .groupBy("client_id", "channel", "month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts.values()],
             *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in money])
    )
    return totals.withColumn("spend_per_meeting", safe_ratio("actual_spend", "meetings_booked")).withColumn(
        "revenue_per_spend", safe_ratio("revenue_influenced", "actual_spend"))


def target_account_coverage(events: DataFrame, accounts: DataFrame, as_of=None, days: int = CHANNEL_DAYS) -> DataFrame:
    """The share of each client's target accounts, by industry, that had an
    event in the last `days` days, and how many of them converted.

    Events match on the account alone.  An account listed under several
    clients or industries counts once in each.
    """
    recent = events.where(F.col("event_date") >= F.date_sub(as_of_date(as_of), days))
    engaged = recent.groupBy("account_id").agg(
        F.bool_or(F.coalesce(F.col("event_type").isin(*CONVERSION_TYPES), F.lit(False))).alias("converted"))
    targets = accounts.select("client_id", "industry", "account_id").distinct()
    return (
        targets.join(engaged, "account_id", "left")
        .groupBy("client_id", "industry")
        .agg(F.count(F.lit(1)).alias("target_accounts"), F.count("converted").alias("engaged_accounts"),
             F.count_if("converted").alias("converted_accounts"))
        .withColumn("engaged_share", safe_ratio("engaged_accounts", "target_accounts"))
    )


def budget_exhaustion_dates(campaigns: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """The first day at whose end a campaign's spend so far exceeds its budget,
    and the days from then to its planned end.

    One row per campaign row.  Undated spend is left out, and a credit on a
    later day does not change the date.  A campaign's daily totals are bounded
    by the calendar, so they travel as one array.
    """
    daily = ad_spend.where(F.col("spend_date").isNotNull()).groupBy("campaign_id", "spend_date").agg(
        F.coalesce(F.sum("spend_amount"), F.lit(0)).cast(SUM_MONEY).alias("spend"))
    so_far = F.sum("spend").over(Window.partitionBy("campaign_id").orderBy("spend_date")).cast(SUM_MONEY)
    totals = daily.withColumn("total", so_far).groupBy("campaign_id").agg(
        F.collect_list(F.struct("spend_date", "total")).alias("totals"))
    over = F.filter("totals", lambda day: day.total > F.col("budget"))
    return (
        campaigns.join(totals, "campaign_id", "left")
        .select("client_id", "campaign_id", "budget", "end_date", F.array_min(over).spend_date.alias("exhausted_on"))
        .withColumn("days_before_end", F.date_diff("end_date", "exhausted_on"))
    )


# -- jobs over a source folder -------------------------------------------------

def current_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_events(staged(spark, source_dir, "raw_events"))


def account_journey_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_journey(staged(spark, source_dir, "raw_events"))


def channel_performance_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return channel_performance_by_month(*[staged(spark, source_dir, t) for t in ("raw_events", "raw_campaigns", "raw_ad_spend")])


def target_account_coverage_job(spark: SparkSession, source_dir: str, as_of=CHANNEL_AS_OF,
                                days: int = CHANNEL_DAYS) -> DataFrame:
    return target_account_coverage(staged(spark, source_dir, "raw_events"), staged(spark, source_dir, "raw_accounts"),
                                   as_of, days)


def budget_exhaustion_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return budget_exhaustion_dates(staged(spark, source_dir, "raw_campaigns"), staged(spark, source_dir, "raw_ad_spend"))


# -- reference SQL over the raw tables ---------------------------------------

CURRENT_EVENTS_SQL = with_staged_views("""
select * from stage_events
qualify row_number() over (partition by event_id order by loaded_at desc nulls last, event_date desc nulls last,
    revenue_influenced desc nulls last, event_type desc nulls last, campaign_id desc, client_id desc, account_id desc) = 1""")
ACCOUNT_JOURNEY_SQL = with_staged_views("""
select client_id, account_id,
       min(event_date) filter (event_type = 'impression') as first_impression_date,
       min(event_date) filter (event_type = 'click') as first_click_date,
       min(event_date) filter (event_type = 'form_fill') as first_form_fill_date,
       min(event_date) filter (event_type = 'meeting_booked') as first_meeting_date,
       case when bool_or(event_type = 'meeting_booked') then 'meeting_booked'
            when bool_or(event_type = 'form_fill') then 'form_fill'
            when bool_or(event_type = 'click') then 'click' else 'impression' end as furthest_step,
       cast(min(event_date) filter (event_type = 'meeting_booked') - min(event_date) as integer) as days_to_meeting
from stage_events
where event_type in ('impression', 'click', 'form_fill', 'meeting_booked')
group by client_id, account_id""")
CHANNEL_PERFORMANCE_BY_MONTH_SQL = with_staged_views("""
select client_id, channel, month,
       count(*) filter (event_type = 'impression') as impressions,
       count(*) filter (event_type = 'click') as clicks,
       count(*) filter (event_type = 'form_fill') as form_fills,
       count(*) filter (event_type = 'meeting_booked') as meetings_booked,
       coalesce(sum(revenue), 0) as revenue_influenced,
       coalesce(sum(spend), 0) as actual_spend,
       cast(coalesce(sum(spend), 0) as double) / nullif(count(*) filter (event_type = 'meeting_booked'), 0) as spend_per_meeting,
       cast(coalesce(sum(revenue), 0) as double) / nullif(cast(coalesce(sum(spend), 0) as double), 0) as revenue_per_spend
from (select distinct campaign_id, client_id, channel from stage_campaigns) join facts using (campaign_id)
group by client_id, channel, month""", """
facts as (
    select campaign_id, cast(date_trunc('month', event_date) as date) as month, event_type,
           case when event_type in ('form_fill', 'meeting_booked') then revenue_influenced end as revenue,
           cast(null as decimal(28,6)) as spend
    from stage_events
    union all
    select campaign_id, cast(date_trunc('month', spend_date) as date), null, null, spend_amount from stage_ad_spend
)""")
TARGET_ACCOUNT_COVERAGE_SQL = with_staged_views("""
select a.client_id, a.industry, count(distinct a.account_id) as target_accounts,
       count(distinct e.account_id) as engaged_accounts,
       count(distinct e.account_id) filter (e.event_type in ('form_fill', 'meeting_booked')) as converted_accounts,
       count(distinct e.account_id) / cast(count(distinct a.account_id) as double) as engaged_share
from stage_accounts a
left join (select distinct account_id, event_type from stage_events
           where event_date >= date '2026-12-31' - interval 90 day) e on a.account_id = e.account_id
group by a.client_id, a.industry""")
BUDGET_EXHAUSTION_DATES_SQL = with_staged_views("""
select client_id, campaign_id, budget, end_date, exhausted_on, cast(end_date - exhausted_on as integer) as days_before_end
from (select c.*, (select min(t.spend_date) from totals t
                   where t.campaign_id = c.campaign_id and t.total > c.budget) as exhausted_on
      from stage_campaigns c)""", """
totals as (
    select campaign_id, spend_date, coalesce(sum(spend_amount) over (
               partition by campaign_id order by spend_date range unbounded preceding), 0) as total
    from stage_ad_spend where spend_date is not null
)""")
