"""How accounts engage over time: credit for revenue, sessions, funnel paths and retention.

Events are first reduced to one row per account and day.  The calendar bounds
those, so what follows per account stays small however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import month_start, ratio
from tenantlens.operators.joins import dealt_by
from tenantlens.operators.staging import with_staged_views
from tenantlens.plans.activity import CURRENT_EVENTS_SQL, current_events
from tenantlens.plans.inputs import staged
from tenantlens.plans.marts import SUM_MONEY
from tenantlens.sources.schemas import CONVERSION_TYPES, EVENT_TYPES

ACCOUNT = ["client_id", "account_id"]
TOUCH_DAYS = 30
SESSION_GAP_DAYS = 7
# Pieces in which the events of an account's day are counted.
DAY_PIECES = 64
FUNNEL_DAYS = 90


def _days(first: int, last: int):
    """The window of an account's days from ``first`` to ``last`` days after each."""
    return Window.partitionBy(*ACCOUNT).orderBy(F.unix_date("event_date")).rangeBetween(first, last)


def revenue_attribution(events: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Revenue per client and campaign: credited for touches, and of its own conversions.

    ``events`` holds every event once.  A conversion's revenue is dealt equally
    to all events of its account in the ``days`` days up to it, itself included,
    in parts cut to six decimals; the conversion keeps what cutting leaves.
    Without a date it is its own only touch.

    The number of touches, and what a touch is credited, depend only on the day.
    Both are sums over a span of days, so touches and conversions are never paired.
    """
    revenue = F.when(F.col("event_type").isin(*CONVERSION_TYPES), F.col("revenue_influenced"))
    rows = events.select(*ACCOUNT, "campaign_id", "event_date", revenue.alias("revenue"))
    day = [*ACCOUNT, "event_date"]
    # A day brings its conversions' revenues along, so both sums over days follow one shuffle.
    daily = rows.where("event_date is not null").groupBy(*day).agg(F.count(F.lit(1)).alias("events"), F.collect_list("revenue").alias("revenues"))
    touches = daily.withColumn("touches", F.sum("events").over(_days(-days, 0)).cast("decimal(20, 0)"))

    def rest(revenue: Column) -> Column:
        return (revenue % (F.col("touches") * F.lit("0.000001").cast("decimal(6, 6)"))).cast(SUM_MONEY)

    none = F.lit(0).cast(SUM_MONEY)
    parts = F.aggregate("revenues", none, lambda total, r: (total + ((r - rest(r)) / F.col("touches")).cast(SUM_MONEY)).cast(SUM_MONEY))
    credit = touches.withColumn("parts", parts).select(*day, "touches", F.sum("parts").over(_days(0, days)).cast(SUM_MONEY).alias("credit"))

    own = F.coalesce("revenue", none)
    attributed = F.when(F.col("event_date").isNull(), own).otherwise(F.col("credit") + F.coalesce(rest(F.col("revenue")), none))
    return rows.join(credit, day, "left").groupBy("client_id", "campaign_id").agg(
        F.sum(attributed).cast(SUM_MONEY).alias("attributed_revenue"), F.sum(own).cast(SUM_MONEY).alias("own_revenue"))


def engagement_sessions(events: DataFrame, gap_days: int = SESSION_GAP_DAYS, rows: int | None = None) -> DataFrame:
    """Runs of an account's dated events, each at most ``gap_days`` days after the one before.

    Few events share their account and day, so tasks of bounded size are dealt
    the events first.  A day of very many events is counted in several pieces.
    ``rows`` may give about how many events there are, which are then not counted.
    """
    rows = events.count() if rows is None else rows
    day = [*ACCOUNT, "event_date"]
    dated = events.where("event_date is not null").select(
        *day, F.col("event_type").isin(*CONVERSION_TYPES).alias("converts"), F.pmod(F.hash("event_id"), F.lit(DAY_PIECES)).alias("piece"))
    pieces = dealt_by(dated, *day, "piece", rows=rows).groupBy(*day, "piece").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("converts").alias("conversions"))
    daily = dealt_by(pieces, *ACCOUNT, rows=rows).groupBy(*day).agg(F.sum("events").alias("events"), F.sum("conversions").alias("conversions"))
    in_order = Window.partitionBy(*ACCOUNT).orderBy("event_date")
    begins = F.coalesce(F.date_diff("event_date", F.lag("event_date").over(in_order)) > gap_days, F.lit(True))
    runs = daily.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return runs.groupBy(*ACCOUNT, "session").agg(
        F.min("event_date").alias("session_start"), F.max("event_date").alias("session_end"),
        F.sum("events").alias("total_events"), F.sum("conversions").alias("conversions")).drop("session")


def ordered_funnel_paths(events: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """Accounts per client that go through the funnel steps in order within ``days`` days.

    For each day the latest first step from which the steps up to now can be
    reached is carried from step to step, so any choice of events counts.
    """
    daily = events.where(F.col("event_date").isNotNull() & F.col("event_type").isin(*EVENT_TYPES)).groupBy(*ACCOUNT, "event_date").agg(
        *[F.bool_or(F.col("event_type") == step).alias(step) for step in EVENT_TYPES])
    so_far = Window.partitionBy(*ACCOUNT).orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    start, reached = F.col("event_date"), []
    for step in EVENT_TYPES:
        reached.append(F.bool_or(F.col(step) & F.coalesce(F.date_diff("event_date", start) <= days, F.lit(False))).alias(step))
        daily = daily.withColumn(f"{step}_start", F.max(F.when(F.col(step), start)).over(so_far))
        start = F.col(f"{step}_start")
    accounts = daily.groupBy(*ACCOUNT).agg(*reached)
    names = ["impression_accounts", "click_accounts", "form_fill_accounts", "meeting_accounts"]
    return accounts.groupBy("client_id").agg(*[F.count_if(step).alias(name) for step, name in zip(EVENT_TYPES, names)]).where(
        "impression_accounts > 0")


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def account_retention(events: DataFrame) -> DataFrame:
    """The share of the accounts first active in a month that are active again each later month."""
    active = events.where("event_date is not null").select(*ACCOUNT, month_start("event_date").alias("month")).distinct()
    since = active.groupBy(*ACCOUNT).agg(F.min("month").alias("first_month"), F.collect_list("month").alias("months")).select(
        "client_id", "first_month", F.explode("months").alias("month"))
    counts = since.groupBy("client_id", "first_month", "month").agg(F.count(F.lit(1)).alias("active_accounts"))
    cohort = counts.where("month = first_month").select("client_id", "first_month", F.col("active_accounts").alias("first_month_accounts"))
    return counts.join(cohort, ["client_id", "first_month"]).select(
        "client_id", "first_month", (_month_number("month") - _month_number("first_month")).cast("int").alias("months_since"),
        "first_month_accounts", "active_accounts", ratio("active_accounts", "first_month_accounts").alias("retention"))


# -- jobs over a source folder -------------------------------------------------

def revenue_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_attribution(current_events(staged(spark, source_dir, "raw_events")))


def engagement_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = staged(spark, source_dir, "raw_events")
    return engagement_sessions(current_events(events), rows=events.count())


def ordered_funnel_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ordered_funnel_paths(staged(spark, source_dir, "raw_events"))


def account_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_retention(staged(spark, source_dir, "raw_events"))


# -- reference SQL over the raw tables ---------------------------------------

_CURRENT = "current_events as (" + CURRENT_EVENTS_SQL[CURRENT_EVENTS_SQL.rindex("select * from stage_events"):] + ")"

REVENUE_ATTRIBUTION_SQL = with_staged_views("""
select client_id, campaign_id, cast(sum(attributed) as decimal(38,6)) as attributed_revenue,
       cast(sum(own) as decimal(38,6)) as own_revenue
from (select client_id, campaign_id, 0 as attributed, 0 as own from current_events
      union all select client_id, campaign_id, part, 0 from credited
      union all select c.client_id, c.campaign_id, c.revenue - coalesce(p.dealt, 0), c.revenue
                from conversions c left join (select event_id, sum(part) as dealt from credited group by event_id) p using (event_id))
group by client_id, campaign_id""", _CURRENT + """,
conversions as (
    select *, revenue_influenced as revenue from current_events
    where event_type in ('form_fill', 'meeting_booked') and revenue_influenced is not null
),
touches as (
    select c.event_id, c.revenue, t.client_id, t.campaign_id, count(*) over (partition by c.event_id) as n
    from conversions c join current_events t on t.client_id = c.client_id and t.account_id = c.account_id
         and t.event_date between c.event_date - 30 and c.event_date
),
credited as (
    select event_id, client_id, campaign_id,
           cast(sign(revenue) * (cast(abs(revenue) * 1000000 as hugeint) // n) as decimal(38,0)) * 0.000001 as part
    from touches
)""")
ENGAGEMENT_SESSIONS_SQL = with_staged_views("""
select client_id, account_id, min(event_date) as session_start, max(event_date) as session_end, count(*) as total_events,
       count(*) filter (event_type in ('form_fill', 'meeting_booked')) as conversions
from (select e.*, (select max(b.event_date) from begins b where b.client_id = e.client_id and b.account_id = e.account_id
                   and b.event_date <= e.event_date) as session
      from current_events e where event_date is not null)
group by client_id, account_id, session""", _CURRENT + """,
begins as (
    select distinct client_id, account_id, event_date from current_events e
    where event_date is not null and not exists (
        select 1 from current_events p where p.client_id = e.client_id and p.account_id = e.account_id
        and p.event_date between e.event_date - 7 and e.event_date - 1)
)""")
ORDERED_FUNNEL_PATHS_SQL = with_staged_views("""
select client_id, count(distinct i.account_id) as impression_accounts, count(distinct c.account_id) as click_accounts,
       count(distinct f.account_id) as form_fill_accounts, count(distinct m.account_id) as meeting_accounts
from (select * from steps where event_type = 'impression') i
left join (select * from steps where event_type = 'click') c using (client_id, account_id)
left join (select * from steps where event_type = 'form_fill') f using (client_id, account_id)
left join (select * from steps where event_type = 'meeting_booked') m using (client_id, account_id)
group by client_id""", """
days as (select distinct client_id, account_id, event_type, event_date from stage_events where event_date is not null),
steps as (
    select client_id, account_id, 'impression' as event_type from days where event_type = 'impression'
    union select i.client_id, i.account_id, unnest(['click', case when f.event_date is not null then 'form_fill' end,
                                                    case when m.event_date is not null then 'meeting_booked' end])
    from days i join days c on c.client_id = i.client_id and c.account_id = i.account_id and c.event_type = 'click'
         and c.event_date between i.event_date and i.event_date + 90
    left join days f on f.client_id = i.client_id and f.account_id = i.account_id and f.event_type = 'form_fill'
         and f.event_date between c.event_date and i.event_date + 90
    left join days m on m.client_id = i.client_id and m.account_id = i.account_id and m.event_type = 'meeting_booked'
         and m.event_date between f.event_date and i.event_date + 90
    where i.event_type = 'impression'
)""")
ACCOUNT_RETENTION_SQL = with_staged_views("""
select client_id, first_month, cast(date_diff('month', first_month, month) as integer) as months_since,
       any_value(size) as first_month_accounts, count(*) as active_accounts, count(*) / cast(any_value(size) as double) as retention
from (select distinct client_id, account_id, cast(date_trunc('month', event_date) as date) as month
      from stage_events where event_date is not null)
join (select *, count(*) over (partition by client_id, first_month) as size from firsts) using (client_id, account_id)
group by client_id, first_month, month""", """
firsts as (
    select client_id, account_id, cast(date_trunc('month', min(event_date)) as date) as first_month
    from stage_events where event_date is not null group by client_id, account_id
)""")
