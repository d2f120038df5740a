"""The marketing marts.

Every mart aggregates the events before it joins a dimension: revenue is
summed per (client, campaign) or per account first, so the join and any
later window see one row per key instead of one per event, and a hot
campaign or account is reduced by partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenantlens.functions.columns import as_of_date, budget_status, cast_money, date_literal, ratio, safe_ratio
from tenantlens.operators.ranking import rank_within, top_k_exact, top_k_global, top_k_with_ties
from tenantlens.operators.staging import stage_ad_spend, with_staged_views
from tenantlens.operators.windows import peer_average
from tenantlens.plans.inputs import mart_path, publish, raw, staged
from tenantlens.sources.loaders import register_source
from tenantlens.sources.schemas import CONVERSION_TYPES

SUM_MONEY = DecimalType(38, 6)

# Parameters the published marts are built with.
CHANNEL_AS_OF = "2026-12-31"
CHANNEL_DAYS = 90
CHANNEL_TOP_K = 3
ACCOUNTS_START_DATE = "2024-01-01"
ACCOUNTS_TOP_K = 10

EFFICIENT_COLUMNS = [
    "client_id", "campaign_id", "campaign_name", "channel", "budget",
    "meetings_booked", "cost_per_meeting", "avg_cost_per_meeting_for_channel",
]


# -- channel revenue ---------------------------------------------------------

def recent_revenue(events: DataFrame, as_of=None, days: int = CHANNEL_DAYS) -> DataFrame:
    """Conversion revenue per event client and campaign over the ``days`` days
    up to ``as_of`` (inclusive lower bound, no upper bound)."""
    recent = events.where(
        F.col("event_type").isin(*CONVERSION_TYPES)
        & (F.col("event_date") >= F.date_sub(as_of_date(as_of), days))
    )
    return recent.groupBy("client_id", "campaign_id").agg(F.sum("revenue_influenced").alias("revenue"))


def revenue_by_channel(per_campaign: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The revenue of campaigns (``client_id, campaign_id, revenue``) per client and channel.

    Unknown campaigns form a NULL channel; a campaign whose key is repeated
    counts once per campaign row.
    """
    with_channel = per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
    return with_channel.groupBy("client_id", "channel").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue_influenced")
    )


def channel_revenue(events: DataFrame, campaigns: DataFrame, as_of=None, days: int = CHANNEL_DAYS) -> DataFrame:
    """Recent conversion revenue per event client and campaign channel."""
    return revenue_by_channel(recent_revenue(events, as_of, days), campaigns)


def channel_revenue_ranking(events: DataFrame, campaigns: DataFrame, as_of=None,
                            days: int = CHANNEL_DAYS) -> DataFrame:
    """Every channel of every client with its trailing conversion revenue and
    its rank within the client (ties share a rank, the next rank skips)."""
    ranked = rank_within(channel_revenue(events, campaigns, as_of, days), ["client_id"],
                         "total_revenue_influenced", "channel_rank")
    return ranked.select("client_id", "channel", "total_revenue_influenced", "channel_rank")


def top_channels(per_campaign: DataFrame, campaigns: DataFrame, k: int = CHANNEL_TOP_K) -> DataFrame:
    """The channels ranked at most ``k`` per client by the revenue of their
    campaigns; ties are kept, so a client can have more than ``k`` rows."""
    ranked = top_k_with_ties(revenue_by_channel(per_campaign, campaigns), ["client_id"],
                             "total_revenue_influenced", k, "channel_rank")
    return ranked.select("client_id", "channel", "total_revenue_influenced", "channel_rank")


def top_channels_per_client(events: DataFrame, campaigns: DataFrame, as_of=None,
                            days: int = CHANNEL_DAYS, k: int = CHANNEL_TOP_K) -> DataFrame:
    """The top channels of every client by recent conversion revenue."""
    return top_channels(recent_revenue(events, as_of, days), campaigns, k)


# -- campaign efficiency -----------------------------------------------------

def meetings_by_campaign(events: DataFrame) -> DataFrame:
    """Booked meetings per event client and campaign, all dates, repeats counted."""
    return (
        events.where(F.col("event_type") == "meeting_booked")
        .groupBy("client_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("meetings_booked"))
    )


def campaign_costs(meetings: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Budget per booked meeting for every campaign row with ``meetings``.

    Counts are matched on campaign id alone and every output key comes from
    the campaign row: an unknown campaign gives a row that is NULL except
    ``meetings_booked``, and meetings under two clients give two rows.
    """
    m = meetings.alias("m")
    c = campaigns.alias("c")
    return m.join(c, F.col("m.campaign_id") == F.col("c.campaign_id"), "left").select(
        F.col("c.client_id").alias("client_id"),
        F.col("c.campaign_id").alias("campaign_id"),
        F.col("c.campaign_name").alias("campaign_name"),
        F.col("c.channel").alias("channel"),
        F.col("c.budget").alias("budget"),
        F.col("m.meetings_booked").alias("meetings_booked"),
        ratio("c.budget", "m.meetings_booked").alias("cost_per_meeting"),
    )


def efficient_campaigns(events: DataFrame, campaigns: DataFrame,
                        peer_keys=("client_id", "channel")) -> DataFrame:
    """Campaign efficiency from the events: see ``compare_campaigns``."""
    return compare_campaigns(meetings_by_campaign(events), campaigns, peer_keys)


def compare_campaigns(meetings: DataFrame, campaigns: DataFrame, peer_keys=("client_id", "channel")) -> DataFrame:
    """Each campaign's cost per meeting beside the mean cost per meeting of
    its peers (same ``peer_keys``, NULLs grouped together, itself included).
    No row is filtered by efficiency."""
    costs = campaign_costs(meetings, campaigns)
    return peer_average(costs, peer_keys, "cost_per_meeting", "avg_cost_per_meeting_for_channel").select(
        *EFFICIENT_COLUMNS
    )


def outperforming_campaigns(efficient: DataFrame) -> DataFrame:
    """Rows cheaper per meeting than their peer average, compared at six
    decimal places; rows with either value NULL are dropped."""
    return efficient.where(
        F.round("cost_per_meeting", 6) < F.round("avg_cost_per_meeting_for_channel", 6)
    )


def cost_percentiles(costs: DataFrame) -> DataFrame:
    """Median and 90th percentile of the cost per meeting on each channel.

    Quantile sketches merge across tasks, so no task holds a channel's costs.
    Their rank error is below a thousandth of the rows.
    """
    return costs.where("cost_per_meeting is not null").groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaign_rows"), F.percentile_approx("cost_per_meeting", [0.5, 0.9], 10_000).alias("costs")
    ).select("channel", "campaign_rows", F.col("costs")[0].alias("median_cost_per_meeting"), F.col("costs")[1].alias("p90_cost_per_meeting"))


# -- account revenue ---------------------------------------------------------

def _account_order():
    return [
        F.desc_nulls_last("total_revenue_influenced"),
        F.asc_nulls_first("account_id"),
        F.asc_nulls_first("account_name"),
        F.asc_nulls_first("industry"),
    ]


def revenue_since(events: DataFrame, start_date=ACCOUNTS_START_DATE) -> DataFrame:
    """Revenue and event count per account id since ``start_date``."""
    return (
        events.where(F.col("event_date") >= date_literal(start_date))
        .groupBy("account_id")
        .agg(F.sum("revenue_influenced").alias("revenue"), F.count(F.lit(1)).alias("events"))
    )


def account_revenue(events: DataFrame, accounts: DataFrame, start_date=ACCOUNTS_START_DATE) -> DataFrame:
    """Revenue since ``start_date`` of every account: see ``credit_accounts``."""
    return credit_accounts(revenue_since(events, start_date), accounts)


def credit_accounts(per_account: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, event count and revenue per event per account, credited to the
    account's client.  Events of unknown accounts are dropped; an event counts
    once per matching account row."""
    joined = per_account.join(
        accounts.select("client_id", "account_id", "account_name", "industry"), "account_id", "inner"
    )
    grouped = joined.groupBy("client_id", "account_id", "account_name", "industry").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue_influenced"),
        F.sum("events").cast("long").alias("total_events"),
    )
    return grouped.withColumn("revenue_per_event", safe_ratio("total_revenue_influenced", "total_events"))


def top_accounts(events: DataFrame, accounts: DataFrame, start_date=ACCOUNTS_START_DATE,
                 k: int = ACCOUNTS_TOP_K) -> DataFrame:
    """The top accounts of every client by revenue since ``start_date``."""
    return rank_accounts(revenue_since(events, start_date), accounts, k)


def rank_accounts(per_account: DataFrame, accounts: DataFrame, k: int = ACCOUNTS_TOP_K) -> DataFrame:
    """At most ``k`` accounts per client by revenue (NULL revenue last, ties
    broken by account id, name and industry)."""
    ranked = top_k_exact(credit_accounts(per_account, accounts), ["client_id"],
                         _account_order(), k, "account_rank")
    return ranked.select("client_id", "account_id", "account_name", "industry",
                         "total_revenue_influenced", "total_events", "revenue_per_event", "account_rank")


def top_accounts_global(raw_events: DataFrame, raw_accounts: DataFrame, start_date=ACCOUNTS_START_DATE,
                        k: int = ACCOUNTS_TOP_K) -> DataFrame:
    """The earlier single-ranking report over the raw tables: ``k`` accounts
    by revenue across all clients.  Unmatched events keep NULL names and
    still count; rows with NULL ids take part."""
    per_account = (
        raw_events.where(F.col("event_date") >= date_literal(start_date))
        .groupBy("account_id")
        .agg(F.sum(cast_money("revenue_influenced")).alias("revenue"), F.count(F.lit(1)).alias("events"))
    )
    joined = per_account.join(raw_accounts.select("account_id", "account_name", "industry"), "account_id", "left")
    grouped = joined.groupBy("account_id", "account_name", "industry").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
        F.sum("events").cast("long").alias("total_events"),
    )
    grouped = grouped.withColumn("revenue_per_event", safe_ratio("total_revenue", "total_events"))
    order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("account_id"),
             F.asc_nulls_first("account_name"), F.asc_nulls_first("industry")]
    return top_k_global(grouped, order, k).select(
        "account_id", "account_name", "industry", "total_revenue", "total_events", "revenue_per_event"
    )


# -- budget variance ---------------------------------------------------------

def campaign_budget_variance(campaigns: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Actual spend against budget for every campaign row.

    Spend is summed per campaign id before the join (all dates, repeats
    counted, NULL amounts ignored); no spend counts as 0.  Zero variance is
    under budget; the percentage is NULL for a zero or NULL budget.
    """
    spend = ad_spend.groupBy("campaign_id").agg(F.sum("spend_amount").alias("spend"))
    joined = campaigns.join(spend, "campaign_id", "left")
    total = F.coalesce(F.col("spend"), F.lit(0)).cast(SUM_MONEY)
    out = joined.select(
        "client_id", "campaign_id", "campaign_name", "channel", "budget",
        total.alias("total_actual_spend"),
    ).withColumn("variance", (F.col("budget") - F.col("total_actual_spend")).cast(SUM_MONEY))
    pct = F.when(
        F.col("budget") != 0,
        F.lit(100.0) * F.col("variance").cast("double") / F.col("budget").cast("double"),
    )
    return out.withColumn("variance_pct", pct).withColumn("status", budget_status("variance"))


def over_budget_campaigns(variance: DataFrame) -> DataFrame:
    """Campaigns whose actual spend exceeds the budget."""
    return variance.where(F.col("status") == "over_budget")


# -- jobs over a source folder -------------------------------------------------

def top_channels_per_client_job(spark: SparkSession, source_dir: str, store: str | None = None,
                                as_of=CHANNEL_AS_OF, days: int = CHANNEL_DAYS, k: int = CHANNEL_TOP_K) -> DataFrame:
    """Build and store the top-channels mart, replacing its previous contents."""
    df = top_channels_per_client(staged(spark, source_dir, "raw_events"),
                                 staged(spark, source_dir, "raw_campaigns"), as_of, days, k)
    return publish(df, mart_path(spark, source_dir, "top_channels_per_client", store))


def channel_revenue_ranking_job(spark: SparkSession, source_dir: str, as_of=CHANNEL_AS_OF,
                                days: int = CHANNEL_DAYS) -> DataFrame:
    """Every client's channels ranked by trailing conversion revenue."""
    return channel_revenue_ranking(staged(spark, source_dir, "raw_events"),
                                   staged(spark, source_dir, "raw_campaigns"), as_of, days)


def efficient_campaigns_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build and store the campaign-efficiency mart (peers: client and channel)."""
    df = efficient_campaigns(staged(spark, source_dir, "raw_events"), staged(spark, source_dir, "raw_campaigns"))
    return publish(df, mart_path(spark, source_dir, "efficient_campaigns", store))


def efficient_campaigns_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign efficiency against all campaigns on the same channel."""
    return efficient_campaigns(staged(spark, source_dir, "raw_events"),
                               staged(spark, source_dir, "raw_campaigns"), peer_keys=("channel",))


def outperforming_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns cheaper per meeting than their client-and-channel peers."""
    return outperforming_campaigns(
        efficient_campaigns(staged(spark, source_dir, "raw_events"), staged(spark, source_dir, "raw_campaigns"))
    )


def cost_percentiles_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high cost per booked meeting on each channel."""
    return cost_percentiles(campaign_costs(meetings_by_campaign(staged(spark, source_dir, "raw_events")),
                                           staged(spark, source_dir, "raw_campaigns")))


def top_accounts_job(spark: SparkSession, source_dir: str, store: str | None = None,
                     start_date=ACCOUNTS_START_DATE, k: int = ACCOUNTS_TOP_K) -> DataFrame:
    """Build and store the top-accounts mart, replacing its previous contents."""
    df = top_accounts(staged(spark, source_dir, "raw_events"), staged(spark, source_dir, "raw_accounts"),
                      start_date, k)
    return publish(df, mart_path(spark, source_dir, "top_accounts", store))


def top_accounts_global_job(spark: SparkSession, source_dir: str, start_date=ACCOUNTS_START_DATE,
                            k: int = ACCOUNTS_TOP_K) -> DataFrame:
    """The single ranking of accounts across clients, from the raw tables."""
    return top_accounts_global(raw(spark, source_dir, "raw_events"), raw(spark, source_dir, "raw_accounts"),
                               start_date, k)


def campaign_budget_variance_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Register the spend export, then build and store the budget-variance mart."""
    spend = stage_ad_spend(register_source(spark, source_dir, "raw_ad_spend"))
    df = campaign_budget_variance(staged(spark, source_dir, "raw_campaigns"), spend)
    return publish(df, mart_path(spark, source_dir, "campaign_budget_variance", store))


def over_budget_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns whose actual spend exceeds the budget."""
    variance = campaign_budget_variance(staged(spark, source_dir, "raw_campaigns"),
                                        stage_ad_spend(raw(spark, source_dir, "raw_ad_spend")))
    return over_budget_campaigns(variance)


# -- reference SQL over the raw tables ---------------------------------------

CHANNEL_REVENUE_CTES = """
recent as (
    select client_id, campaign_id, revenue_influenced
    from stage_events
    where event_type in ('form_fill', 'meeting_booked')
      and event_date >= cast(date '2026-12-31' - interval 90 day as date)
),
by_channel as (
    select e.client_id, c.channel, sum(e.revenue_influenced) as total_revenue_influenced
    from recent e left join stage_campaigns c on e.campaign_id = c.campaign_id
    group by e.client_id, c.channel
),
ranked as (
    select client_id, channel, total_revenue_influenced,
           rank() over (partition by client_id order by total_revenue_influenced desc nulls last) as channel_rank
    from by_channel
)"""

CHANNEL_REVENUE_RANKING_SQL = with_staged_views("select * from ranked", CHANNEL_REVENUE_CTES)
TOP_CHANNELS_PER_CLIENT_SQL = with_staged_views("select * from ranked where channel_rank <= 3",
                                                CHANNEL_REVENUE_CTES)

CAMPAIGN_COSTS_CTES = """
meetings as (
    select client_id, campaign_id, count(*) as meetings_booked
    from stage_events where event_type = 'meeting_booked'
    group by client_id, campaign_id
),
costs as (
    select c.client_id, c.campaign_id, c.campaign_name, c.channel, c.budget, m.meetings_booked,
           cast(c.budget as double) / m.meetings_booked as cost_per_meeting
    from meetings m left join stage_campaigns c on m.campaign_id = c.campaign_id
)"""

EFFICIENT_CAMPAIGNS_SQL = with_staged_views(
    """select *, avg(cost_per_meeting) over (partition by client_id, channel) as avg_cost_per_meeting_for_channel
    from costs""", CAMPAIGN_COSTS_CTES)
EFFICIENT_CAMPAIGNS_BY_CHANNEL_SQL = with_staged_views(
    """select *, avg(cost_per_meeting) over (partition by channel) as avg_cost_per_meeting_for_channel
    from costs""", CAMPAIGN_COSTS_CTES)
OUTPERFORMING_CAMPAIGNS_SQL = with_staged_views(
    """select * from (
        select *, avg(cost_per_meeting) over (partition by client_id, channel) as avg_cost_per_meeting_for_channel
        from costs) e
    where round(cost_per_meeting, 6) < round(avg_cost_per_meeting_for_channel, 6)""", CAMPAIGN_COSTS_CTES)

TOP_ACCOUNTS_SQL = with_staged_views("""
select * from (
    select *, row_number() over (
        partition by client_id
        order by total_revenue_influenced desc nulls last, account_id asc nulls first,
                 account_name asc nulls first, industry asc nulls first) as account_rank
    from (
        select a.client_id, e.account_id, a.account_name, a.industry,
               sum(e.revenue_influenced) as total_revenue_influenced,
               count(*) as total_events,
               cast(sum(e.revenue_influenced) as double) / count(*) as revenue_per_event
        from stage_events e join stage_accounts a on e.account_id = a.account_id
        where e.event_date >= date '2024-01-01'
        group by a.client_id, e.account_id, a.account_name, a.industry
    ) g
) r where account_rank <= 10""")

TOP_ACCOUNTS_GLOBAL_SQL = """
select e.account_id, a.account_name, a.industry,
       sum(cast(e.revenue_influenced as decimal(28,6))) as total_revenue,
       count(*) as total_events,
       cast(sum(cast(e.revenue_influenced as decimal(28,6))) as double) / count(*) as revenue_per_event
from raw_events e left join raw_accounts a on e.account_id = a.account_id
where e.event_date >= date '2024-01-01'
group by e.account_id, a.account_name, a.industry
order by total_revenue desc nulls last, e.account_id asc nulls first,
         a.account_name asc nulls first, a.industry asc nulls first
limit 10"""

BUDGET_VARIANCE_CTES = """
spend as (
    select campaign_id, sum(spend_amount) as spend from stage_ad_spend group by campaign_id
),
variance as (
    select c.client_id, c.campaign_id, c.campaign_name, c.channel, c.budget,
           cast(coalesce(s.spend, 0) as decimal(38,6)) as total_actual_spend,
           cast(c.budget - coalesce(s.spend, 0) as decimal(38,6)) as variance
    from stage_campaigns c left join spend s on c.campaign_id = s.campaign_id
),
labelled as (
    select *,
           case when budget <> 0 then 100.0 * cast(variance as double) / cast(budget as double) end as variance_pct,
           case when variance >= 0 then 'under_budget' when variance < 0 then 'over_budget' end as status
    from variance
)"""

CAMPAIGN_BUDGET_VARIANCE_SQL = with_staged_views("select * from labelled", BUDGET_VARIANCE_CTES)
OVER_BUDGET_CAMPAIGNS_SQL = with_staged_views("select * from labelled where status = 'over_budget'",
                                              BUDGET_VARIANCE_CTES)
