"""How late events arrive, to choose how far back a refresh of the trend must look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import month_start, utc_date
from tenantlens.operators.staging import with_staged_views
from tenantlens.plans.inputs import staged


def event_arrival_delays(events: DataFrame) -> DataFrame:
    """How complete each month's events were after each further month of waiting.

    A row for each month of events and number of months (calendar months in UTC)
    after which some of them landed.  The number is negative for events dated
    after the month they landed in.  Undated events are left out; a row
    delivered twice counts twice.  The events are reduced to these rows first,
    so the running totals go over a few rows for each month.
    """
    months = lambda date: F.year(date) * 12 + F.month(date)
    late = (months(utc_date("loaded_at")) - months(F.col("event_date"))).cast("int")
    counts = (
        events.where("event_date is not null")
        .groupBy(month_start("event_date").alias("event_month"), late.alias("months_late"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    month = Window.partitionBy("event_month")
    so_far = F.sum("events").over(month.orderBy("months_late").rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("events_so_far", so_far).withColumn(
        "share_so_far", F.col("events_so_far") / F.sum("events").over(month))


def event_arrival_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of each month's events that had landed after each month of waiting."""
    return event_arrival_delays(staged(spark, source_dir, "raw_events"))


EVENT_ARRIVAL_DELAYS_SQL = with_staged_views("""
select
    event_month, months_late, events,
    cast(sum(events) over (partition by event_month order by months_late) as bigint) as events_so_far,
    sum(events) over (partition by event_month order by months_late)
        / cast(sum(events) over (partition by event_month) as double) as share_so_far
from counts
""", """
counts as (
    select
        cast(date_trunc('month', event_date) as date) as event_month,
        cast(date_diff('month', event_date, cast(timezone('UTC', loaded_at) as date)) as int) as months_late,
        count(*) as events
    from stage_events
    where event_date is not null
    group by all
)""")
