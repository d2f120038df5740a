"""Totals of the events that several marts share, from one scan.

The marts need the events by campaign, and by account and month.  Both
groupings are taken in one pass and stored once, and each mart starts from its
own part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import as_of_date, date_literal, month_start
from tenantlens.plans.marts import ACCOUNTS_START_DATE, CHANNEL_AS_OF, CHANNEL_DAYS
from tenantlens.sources.schemas import CONVERSION_TYPES


def _campaign_measures(as_of, days: int) -> list:
    recent = F.col("event_type").isin(*CONVERSION_TYPES) & (F.col("event_date") >= F.date_sub(as_of_date(as_of), days))
    return [F.count_if(F.col("event_type") == "meeting_booked").alias("meetings_booked"),
            F.count_if(recent).alias("recent_conversions"), F.sum(F.when(recent, F.col("revenue_influenced"))).alias("recent_revenue")]


def campaign_totals(events: DataFrame, as_of=CHANNEL_AS_OF, days: int = CHANNEL_DAYS) -> DataFrame:
    """Booked meetings and trailing conversion revenue per event client and campaign."""
    return events.groupBy("client_id", "campaign_id").agg(*_campaign_measures(as_of, days))


def event_totals(events: DataFrame, as_of=CHANNEL_AS_OF, days: int = CHANNEL_DAYS, start_date=ACCOUNTS_START_DATE) -> DataFrame:
    """The rows of ``campaign_totals``, and rows per client, account and month
    with the events, and those since ``start_date`` with their revenue.
    ``by_account`` tells which of the two a row is."""
    since = F.col("event_date") >= date_literal(start_date)
    client, campaign, account, month = map(F.col, ("client_id", "campaign_id", "account_id", "event_month"))
    rows = events.withColumn("event_month", month_start("event_date"))
    return rows.groupingSets([[client, campaign], [client, account, month]], client, campaign, account, month).agg(
        (F.grouping("campaign_id") == 1).alias("by_account"), *_campaign_measures(as_of, days), F.count("event_id").alias("total_events"),
        F.count_if(since).alias("events_since"), F.sum(F.when(since, F.col("revenue_influenced"))).alias("revenue_since"))


def by_campaign(totals: DataFrame) -> DataFrame:
    return totals.where("not by_account")


def meetings(totals: DataFrame) -> DataFrame:
    """Booked meetings of each client and campaign that has any."""
    return totals.where("meetings_booked > 0").select("client_id", "campaign_id", "meetings_booked")


def recent_revenue(totals: DataFrame) -> DataFrame:
    """Trailing conversion revenue of each client and campaign with a conversion."""
    return totals.where("recent_conversions > 0").select("client_id", "campaign_id", F.col("recent_revenue").alias("revenue"))


def events_by_month(totals: DataFrame) -> DataFrame:
    """Events per client, account and month."""
    return totals.where("by_account").select("client_id", "account_id", "event_month", "total_events")


def account_revenue(totals: DataFrame) -> DataFrame:
    """Revenue and events of each account since the start date."""
    return totals.where("by_account and events_since > 0").groupBy("account_id").agg(
        F.sum("revenue_since").alias("revenue"), F.sum("events_since").alias("events"))
