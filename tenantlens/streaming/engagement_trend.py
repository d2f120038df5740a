"""Maintain the engagement trend continuously from the event stream.

Each micro-batch is staged (rows with a missing id are quarantined), counted
per client, account and month, and added to the stored trend.  Only the
accounts in the batch are recomputed: their months are merged with the new
counts and their previous-month values recomputed, so a late row of any age
updates its own month and the next month's previous value.  Only the
months holding a changed row are rewritten.

Counts are added, so a batch must be applied once.  The table's commit
note records the stream and its last applied batch id: a batch that Spark
replays after a stop or failure is skipped if it was applied, and a publish
that was cut short is finished before the next batch.  A stream with a new
checkpoint folder reads all files again, and so builds the table anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.incremental import upsert_delete_insert
from tenantlens.operators.joins import materialize
from tenantlens.operators.staging import STAGED_VIEWS_SQL, quarantined_rows, stage_events
from tenantlens.operators.windows import previous_period
from tenantlens.plans.inputs import mart_path
from tenantlens.plans.trend import (
    ACCOUNT_KEYS,
    TREND_COLUMNS,
    TREND_CTES,
    events_by_month,
    trend_table,
    with_previous,
)
from tenantlens.sources.loaders import source_path
from tenantlens.sources.schemas import TREND, TREND_KEYS
from tenantlens.sources.storage import read_text, write_table, write_text
from tenantlens.streaming.sources import read_event_stream, stream_checkpoint


def apply_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Trend rows that change when ``added`` monthly counts are added to the
    stored trend: new or grown months, and months whose previous value moves."""
    affected = added.select(*ACCOUNT_KEYS).distinct()
    current = stored.join(affected, ACCOUNT_KEYS, "left_semi")
    s = current.select(*[F.col(k).alias(f"s_{k}") for k in TREND_KEYS],
                       F.col("total_events").alias("old_total"), F.col("prev_month_events").alias("old_prev"))
    a = added.select(*[F.col(k).alias(f"a_{k}") for k in TREND_KEYS], F.col("total_events").alias("added"))
    merged = s.join(a, [s[f"s_{k}"].eqNullSafe(a[f"a_{k}"]) for k in TREND_KEYS], "full_outer")
    stored_side = F.col("old_total").isNotNull()
    merged = merged.select(
        *[F.when(stored_side, F.col(f"s_{k}")).otherwise(F.col(f"a_{k}")).alias(k) for k in TREND_KEYS],
        "old_total", "old_prev",
        (F.coalesce("old_total", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("total_events"),
    )
    lagged = previous_period(merged, ACCOUNT_KEYS, "event_month", "total_events", "prev_month_events")
    changed = lagged.where(
        ~F.col("total_events").eqNullSafe(F.col("old_total")) | ~F.col("prev_month_events").eqNullSafe(F.col("old_prev"))
    )
    return changed.withColumn("mom_change", F.col("total_events") - F.col("prev_month_events")).select(*TREND_COLUMNS)


class TrendStreamWriter:
    """``foreachBatch`` function that folds each micro-batch into the trend."""

    def __init__(self, trend_path: str, quarantine_path: str, stream: str):
        self.stream = stream
        self.trend_path = trend_path
        self.quarantine_path = quarantine_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = trend_table(spark, self.trend_path)
        table.recover()
        note = (table.last_note() or {}) if table.exists() else {}
        known = note.get("stream") == self.stream
        if known and batch_id <= note["stream_batch"]:
            return
        if note and not known and batch_id > 0:
            raise ValueError(f"{self.trend_path} was written by another stream; start this one with a new checkpoint folder")
        # The batch is read twice (quarantine, then counts): re-reading its
        # landing files is cheaper than caching them.  The quarantine folder of
        # a batch is rewritten whole on a replay, so its rows appear once.
        write_table(quarantined_rows(batch, "raw_events"), f"{self.quarantine_path}/batch_id={batch_id}")
        self._fold(spark, table, events_by_month(stage_events(batch)), batch_id, anew=not known)

    def _fold(self, spark: SparkSession, table, added: DataFrame, batch_id: int, anew: bool) -> None:
        note = {"stream": self.stream, "stream_batch": batch_id}
        if anew:
            table.replace(with_previous(added), note)
            return
        added = materialize(added)
        stored = table.read()
        changed = materialize(apply_counts(stored, added))
        # Months are bounded by the calendar, so the changed-month list is
        # broadcast; the NULL month matches itself.
        months = F.broadcast(changed.select(F.col("event_month").alias("changed_month")).distinct())
        touched = stored.join(months, F.col("event_month").eqNullSafe(F.col("changed_month")), "left_semi")
        table.replace_partitions(upsert_delete_insert(touched, changed, TREND_KEYS), note)


def start_trend_stream(spark: SparkSession, landing_path: str, trend_path: str, quarantine_path: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that maintains the trend at ``trend_path``."""
    events = read_event_stream(spark, landing_path, max_files_per_trigger)
    checkpoint = stream_checkpoint(spark, trend_path, "engagement_trend")
    identity = f"{checkpoint}/stream_identity"
    if read_text(spark, identity) is None:
        write_text(spark, identity, uuid.uuid4().hex)
    fold = TrendStreamWriter(trend_path, quarantine_path, read_text(spark, identity))
    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_account_engagement_trend(spark: SparkSession, landing_path: str, trend_path: str, quarantine_path: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every landing file not yet read into the trend, then return it."""
    start_trend_stream(spark, landing_path, trend_path, quarantine_path, max_files_per_trigger).awaitTermination()
    table = trend_table(spark, trend_path)
    return table.read() if table.exists() else spark.createDataFrame([], TREND)


def stream_account_engagement_trend_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return stream_account_engagement_trend(
        spark,
        source_path(source_dir, "raw_events"),
        mart_path(spark, source_dir, "streams/account_engagement_trend", store),
        mart_path(spark, source_dir, "streams/trend_quarantine", store),
    )


STREAM_ACCOUNT_ENGAGEMENT_TREND_SQL = ("with " + STAGED_VIEWS_SQL.strip() + ",\n" + TREND_CTES.strip()
                                       + "\nselect * from trend")
