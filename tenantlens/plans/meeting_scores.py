"""How likely each account is to book a meeting soon, so that sales can call the best ones first."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import date_literal, utc_instant
from tenantlens.operators.joins import materialize
from tenantlens.plans.activity import current_events
from tenantlens.plans.inputs import staged
from tenantlens.sources.schemas import EVENT_TYPES

ACCOUNT = ["client_id", "account_id"]
CUTOFF = dt.date(2026, 7, 1)
DAYS = 90
MEETING = "meeting_booked"
#: An account's funnel steps are counted over so many days before the day it is scored on.
RECENT_DAYS = 365
#: Keeps the weights small where few meetings are known.
REGULARIZATION = 0.01


def account_features(daily: DataFrame, day: dt.date) -> DataFrame:
    """What is known of each account before ``day``: recent events of each funnel
    step, events overall, and days since the latest.  ``daily`` holds the number
    of ``events`` per account, date and type.  More and shorter spans rank large
    tables no better, and small ones worse."""
    age = F.date_diff(date_literal(day), F.col("event_date"))
    count = lambda which: F.log1p(F.coalesce(F.sum(F.when(which, F.col("events"))), F.lit(0)).cast("double"))
    steps = [count((F.col("event_type") == step) & (age <= RECENT_DAYS)).alias(step) for step in EVENT_TYPES]
    return daily.where(F.col("event_date") < date_literal(day)).groupBy(*ACCOUNT).agg(
        *steps, count(F.lit(True)).alias("all_events"), F.log1p(F.min(age).cast("double")).alias("days_since"))


def account_meeting_scores(events: DataFrame, cutoff: dt.date = CUTOFF, days: int = DAYS) -> DataFrame:
    """A score from 0 to 1 for every account with an event before ``cutoff``: the
    estimated chance that it books a meeting in the ``days`` days from then on.

    ``events`` holds every event once, as known at the cutoff.  A logistic
    regression learns from the ``days`` days before the cutoff: which accounts
    booked then, given what was known of them before.  If no account has
    earlier events, there is nothing to learn from and every score is 0.
    """
    daily = materialize(events.where(F.col("event_date") < date_literal(cutoff))
                        .groupBy(*ACCOUNT, "event_date", "event_type").agg(F.count(F.lit(1)).alias("events")))
    start = cutoff - dt.timedelta(days=days)
    booked = daily.where((F.col("event_date") >= date_literal(start)) & (F.col("event_type") == MEETING))
    booked = booked.select(*ACCOUNT, F.lit(1.0).alias("booked")).distinct()
    known = account_features(daily, start).join(booked, ACCOUNT, "left").fillna(0.0, ["booked"])
    accounts = account_features(daily, cutoff)
    if known.isEmpty():
        return accounts.select(*ACCOUNT, F.lit(0.0).alias("score"))
    assembler = VectorAssembler(inputCols=[c for c in accounts.columns if c not in ACCOUNT], outputCol="features")
    model = LogisticRegression(labelCol="booked", regParam=REGULARIZATION).fit(assembler.transform(known))
    return model.transform(assembler.transform(accounts)).select(*ACCOUNT, vector_to_array("probability")[1].alias("score"))


def account_meeting_scores_job(spark: SparkSession, source_dir: str, cutoff: dt.date = CUTOFF, days: int = DAYS) -> DataFrame:
    """Score every account from the events that had landed by the cutoff."""
    landed = staged(spark, source_dir, "raw_events").where(F.col("loaded_at") < utc_instant(f"{cutoff.isoformat()} 00:00:00"))
    return account_meeting_scores(current_events(landed), cutoff, days)
