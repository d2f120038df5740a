"""Declared schemas of the raw landing tables and the staged views.

Raw tables are read with these schemas and never inferred, so a file whose
columns or types drift fails the load instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money after staging: exact to six places, wide enough for any budget.
MONEY = DecimalType(28, 6)

# The funnel steps of an engagement event, first to last.
EVENT_TYPES = ("impression", "click", "form_fill", "meeting_booked")
# The funnel steps that carry influenced revenue.
CONVERSION_TYPES = ("form_fill", "meeting_booked")
# The marketing channels a campaign can run on.
CHANNELS = ("linkedin", "google", "email", "display", "content")


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


RAW_EVENTS = _fields(
    ("event_id", StringType()),
    ("campaign_id", StringType()),
    ("client_id", StringType()),
    ("event_date", DateType()),
    ("event_type", StringType()),
    ("account_id", StringType()),
    ("revenue_influenced", DoubleType()),
    ("loaded_at", TimestampType()),
)

RAW_CAMPAIGNS = _fields(
    ("campaign_id", StringType()),
    ("client_id", StringType()),
    ("channel", StringType()),
    ("campaign_name", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("budget", DoubleType()),
)

RAW_ACCOUNTS = _fields(
    ("account_id", StringType()),
    ("account_name", StringType()),
    ("industry", StringType()),
    ("employee_count", IntegerType()),
    ("client_id", StringType()),
)

RAW_AD_SPEND = _fields(
    ("campaign_id", StringType()),
    ("spend_date", DateType()),
    ("spend_amount", DoubleType()),
)

RAW_SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "raw_campaigns": RAW_CAMPAIGNS,
    "raw_accounts": RAW_ACCOUNTS,
    "raw_ad_spend": RAW_AD_SPEND,
}

# Ids that staging requires per raw table, in the order they are reported.
REQUIRED_KEYS = {
    "raw_events": ("event_id", "campaign_id", "client_id", "account_id"),
    "raw_campaigns": ("campaign_id", "client_id"),
    "raw_accounts": ("account_id", "client_id"),
    "raw_ad_spend": ("campaign_id",),
}

# The monthly engagement trend, in its published column order.
TREND = _fields(
    ("client_id", StringType()),
    ("account_id", StringType()),
    ("event_month", DateType()),
    ("total_events", LongType()),
    ("prev_month_events", LongType()),
    ("mom_change", LongType()),
)
TREND_KEYS = ("client_id", "account_id", "event_month")
