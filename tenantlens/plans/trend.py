"""The monthly engagement trend and its incremental refresh.

The trend counts events per client, account and calendar month, and puts
beside each month the count of the account's previous active month and the
change.  Events are counted before the window, so the window's shuffle
carries one row per account-month, and its partitions (one per account)
hold at most one row per month.

The stored trend is partitioned by month and clustered by client and
account.  A refresh recomputes the months from a lookback cutoff onward
from all events and upserts them, rewriting only the months from there on.
Two boundaries are offered for the first recomputed month of an account:

* ``seeded`` takes its previous count from the account's latest stored
  month before the cutoff, so the refreshed dated months equal a full
  rebuild when late events fall inside the lookback window;
* ``window`` computes previous counts inside the recomputed months only,
  so each account's first recomputed month has no previous count.

``merge`` is the ``window`` refresh written as a keyed merge that refuses a
batch holding a key twice.

Undated events never enter a refresh, so each account's undated-month row
keeps its stored values (including a previous count that may lag behind a
grown latest month) until a full refresh rebuilds it.  The streaming trend,
which folds every event in, keeps that row current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import date_literal, momentum_label, month_start, period_change, utc_date
from tenantlens.operators.incremental import (
    cutoff_date,
    same_columns,
    sync_columns,
    upsert_delete_insert,
    upsert_merge,
)
from tenantlens.operators.joins import dealt_by, materialize
from tenantlens.operators.staging import with_staged_views
from tenantlens.operators.windows import previous_period
from tenantlens.plans.inputs import mart_path, publish, staged
from tenantlens.plans.seeds import AccountSeeds
from tenantlens.sources.schemas import TREND, TREND_KEYS
from tenantlens.sources.storage import PartitionedTable, read_table, remove_own, write_table

TREND_COLUMNS = TREND.fieldNames()
ACCOUNT_KEYS = ["client_id", "account_id"]
LOOKBACK_MONTHS = 2
MODES = ("seeded", "window", "merge")


def events_by_month(events: DataFrame) -> DataFrame:
    """Staged rows per client, account and month (NULL dates form a NULL
    month); every event type counts and a repeated row counts each time."""
    return events.groupBy("client_id", "account_id", month_start("event_date").alias("event_month")).agg(
        F.count("event_id").alias("total_events")
    )


def add_up(counts: DataFrame) -> DataFrame:
    """One row per client, account and month from monthly counts that come in parts."""
    return counts.groupBy(*TREND_KEYS).agg(F.sum("total_events").alias("total_events"))


def with_previous(counts: DataFrame) -> DataFrame:
    """Add the previous active month's count and the change to monthly counts."""
    lagged = previous_period(counts, ACCOUNT_KEYS, "event_month", "total_events", "prev_month_events")
    return lagged.withColumn("mom_change", period_change("total_events", "prev_month_events")).select(
        *TREND_COLUMNS
    )


def engagement_trend(events: DataFrame) -> DataFrame:
    """The full engagement trend of a set of staged events."""
    return with_previous(events_by_month(events))


def account_momentum(trend: DataFrame) -> DataFrame:
    """Each account's latest dated trend row with a momentum label.

    The latest row is picked with a grouped ``max_by`` on the window's own
    partitioning, so no further shuffle is needed.
    """
    latest = (
        trend.where(F.col("event_month").isNotNull())
        .groupBy(*ACCOUNT_KEYS)
        .agg(F.max_by(F.struct(*TREND_COLUMNS[2:]), "event_month").alias("latest"))
    )
    return latest.select(*ACCOUNT_KEYS, "latest.*").withColumn("label", momentum_label("mom_change"))


def approx_engaged_accounts(events: DataFrame) -> DataFrame:
    """Approximate distinct accounts per client and month from a HyperLogLog
    sketch of 2^14 registers, which is exact for small groups and within 5% for
    large ones; NULL dates form a NULL month."""
    return events.groupBy("client_id", month_start("event_date").alias("event_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).cast("double").alias("engaged_accounts_estimate")
    )


# -- incremental refresh -----------------------------------------------------

def trend_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored trend: month partitions, rows clustered by client and account."""
    return PartitionedTable(spark, path, "event_month", ACCOUNT_KEYS, TREND)


def recompute_batch(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Monthly counts of the events dated on or after ``cutoff`` (the filter
    is on the plain date, so it reaches the scan; NULL dates never enter)."""
    return events_by_month(events.where(F.col("event_date") >= date_literal(cutoff)))


def seeded_batch(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trend rows of the recomputed months whose first month per account takes
    its previous count from the account's latest stored month before the
    cutoff, however old (``seeds``, with its total_events; earlier months of the
    account may be among them)."""
    columns = [*TREND_KEYS, "total_events"]
    # Seeds are older than the months recomputed, so the latest is the row before the account's first.
    rows = counts.select(*columns, F.lit(False).alias("is_seed")).unionByName(seeds.select(*columns, F.lit(True).alias("is_seed")))
    lagged = previous_period(rows, ACCOUNT_KEYS, "event_month", "total_events", "prev_month_events").where(~F.col("is_seed"))
    return lagged.withColumn("mom_change", period_change("total_events", "prev_month_events")).select(
        *TREND_COLUMNS
    )


def refresh_trend(spark: SparkSession, events: DataFrame, path: str, mode: str = "seeded",
                  full_refresh: bool = False, lookback_months: int = LOOKBACK_MONTHS,
                  read_back: bool = True, counts: DataFrame | None = None) -> DataFrame | None:
    """Refresh the stored trend at ``path`` from staged ``events`` and return it.

    Builds in full when no stored table exists or on request.  Otherwise the
    cutoff is the latest stored month minus ``lookback_months``; months from
    the cutoff on are recomputed from all events (counts are recomputed,
    never added to, so a rerun does not double count) and upserted by
    client, account and month.  Stored rows absent from the batch stay,
    among them the undated-month rows, which only a full refresh rebuilds.
    When the stored columns differ from the trend's, the whole table is
    rewritten with the trend's columns (new ones NULL in old rows).
    A run interrupted while publishing is finished by the next run first, which
    then keeps that run's cutoff, so that the rerun gives the same table.
    ``counts`` may give the monthly counts of all the events, in one or more parts
    for each client, account and month; the events are then not read again.  Of the
    stored months before the cutoff, a seeded refresh reads only the last few,
    except for the first one after another program wrote the table.
    Returns the stored table, or None when ``read_back`` is false.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    table = trend_table(spark, path)
    seeds = AccountSeeds(table, ACCOUNT_KEYS)
    finished = table.recover() or {}
    if full_refresh or finished.get("kind") == "full" or not table.exists():
        table.replace(with_previous(events_by_month(events) if counts is None else add_up(counts)), {"kind": "full"})
        if mode == "seeded":
            stored = table.read()
            seeds.before(stored, cutoff_date(stored, "event_month", lookback_months))
            seeds.keep()
        return table.read() if read_back else None

    stored_raw = table.read_as_stored()
    if "cutoff" in finished:
        cutoff = dt.date.fromisoformat(finished["cutoff"])
    else:
        cutoff = cutoff_date(stored_raw, "event_month", lookback_months)
    stored = sync_columns(stored_raw, TREND)
    recent = stored.where(F.col("event_month") >= date_literal(cutoff))
    # Counts, seeds and stored rows are dealt to the same tasks by account once, and meet there.
    deal = partial(dealt_by, rows=stored.count())
    if counts is None:
        counts = deal(recompute_batch(events, cutoff), *ACCOUNT_KEYS)
    else:
        # A cutoff is the first day of a month, so whole months are recomputed.
        counts = add_up(deal(counts.where(F.col("event_month") >= date_literal(cutoff)), *ACCOUNT_KEYS))
    if mode == "seeded":
        batch = seeded_batch(counts, deal(seeds.before(stored, cutoff), *ACCOUNT_KEYS))
    else:
        batch = with_previous(counts)
    if mode == "merge":
        # Its keys are checked before its rows are merged; the events are read once for both.
        batch = materialize(batch)
    note = {"kind": mode, "cutoff": cutoff.isoformat()}
    upsert = upsert_merge if mode == "merge" else upsert_delete_insert
    if not same_columns(stored_raw.schema, TREND, ignore=("event_month",)):
        table.replace(upsert(stored, batch, TREND_KEYS), note)
    else:
        table.replace_partitions(upsert(deal(recent, *ACCOUNT_KEYS), batch, TREND_KEYS), note)
    if mode == "seeded":
        seeds.keep()
    return table.read() if read_back else None


def late_events_missed(events: DataFrame, cutoff: dt.date, loaded_since) -> DataFrame:
    """Events loaded at or after ``loaded_since`` (a timestamp column or
    literal) that a refresh with ``cutoff`` cannot absorb, because they are
    dated before the cutoff or not dated, per client, account and month."""
    missed = events.where(
        (F.col("loaded_at") >= loaded_since)
        & (F.col("event_date").isNull() | (F.col("event_date") < date_literal(cutoff)))
    )
    return missed.groupBy("client_id", "account_id", month_start("event_date").alias("event_month")).agg(
        F.count(F.lit(1)).alias("missed_events")
    )


def late_events_absorbed(events: DataFrame, cutoff: dt.date, loaded_since) -> DataFrame:
    """Events loaded at or after ``loaded_since`` that a refresh with
    ``cutoff`` does absorb, because they are dated on or after the cutoff,
    per client, account and month."""
    absorbed = events.where((F.col("loaded_at") >= loaded_since) & (F.col("event_date") >= date_literal(cutoff)))
    return absorbed.groupBy("client_id", "account_id", month_start("event_date").alias("event_month")).agg(
        F.count(F.lit(1)).alias("absorbed_events")
    )


def reconcile_trends(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Keys where two trends disagree on total or previous count (NULLs equal),
    or that exist on one side only."""
    i = incremental.select(
        *[F.col(k).alias(f"i_{k}") for k in TREND_KEYS],
        F.col("total_events").alias("incremental_total_events"),
        F.col("prev_month_events").alias("incremental_prev_month_events"),
    )
    f = full.select(
        *[F.col(k).alias(f"f_{k}") for k in TREND_KEYS],
        F.col("total_events").alias("full_total_events"),
        F.col("prev_month_events").alias("full_prev_month_events"),
    )
    cond = [i[f"i_{k}"].eqNullSafe(f[f"f_{k}"]) for k in TREND_KEYS]
    joined = i.join(f, cond, "full_outer")
    differ = ~F.col("incremental_total_events").eqNullSafe(F.col("full_total_events")) | ~F.col(
        "incremental_prev_month_events"
    ).eqNullSafe(F.col("full_prev_month_events"))
    present_i = F.col("incremental_total_events").isNotNull()
    keys = [F.when(present_i, F.col(f"i_{k}")).otherwise(F.col(f"f_{k}")).alias(k) for k in TREND_KEYS]
    return joined.where(differ).select(
        *keys,
        "incremental_total_events",
        "incremental_prev_month_events",
        "full_total_events",
        "full_prev_month_events",
    )


def rerun_changes(spark: SparkSession, events: DataFrame, path: str, mode: str = "seeded", counts: DataFrame | None = None) -> DataFrame:
    """Refresh the stored trend at ``path`` once more and return the rows whose
    counts that changed, with both values; a row only one side has is NULL on
    the other.  ``counts`` is as in ``refresh_trend``."""
    before = materialize(trend_table(spark, path).read())
    changed = reconcile_trends(before, refresh_trend(spark, events, path, mode, counts=counts))
    return changed.select(
        F.lit(mode).alias("mode"), *TREND_KEYS,
        F.col("incremental_total_events").alias("total_events_before"),
        F.col("full_total_events").alias("total_events_after"),
        F.col("incremental_prev_month_events").alias("prev_month_events_before"),
        F.col("full_prev_month_events").alias("prev_month_events_after"),
    )


def landing_months(events: DataFrame) -> list[dt.date]:
    """Calendar months (UTC) from the earliest to the latest ``loaded_at``."""
    row = events.agg(
        F.min(month_start(utc_date("loaded_at"))).alias("first"),
        F.max(month_start(utc_date("loaded_at"))).alias("last"),
    ).first()
    if row["first"] is None:
        return []
    months, month = [], row["first"]
    while month <= row["last"]:
        months.append(month)
        month = _next_month(month)
    return months


def _next_month(month: dt.date) -> dt.date:
    return dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)


def backfill_trend(spark: SparkSession, events: DataFrame, path: str, mode: str = "seeded") -> DataFrame:
    """Replay the refresh month by month over the landing history.

    For each landing month M, the refresh sees the events loaded before the
    first day of the next month (UTC); the first run builds in full and each
    later run takes its cutoff and seeds from the table the previous run
    stored.  Each run's table is stored, which also cuts the lineage between
    runs.  Returns the final stored trend.

    The events are counted once, by landing month too, and kept beside the trend
    in a folder per event month, so a run reads only the months it recomputes.
    """
    months = landing_months(events)
    if not months:
        return refresh_trend(spark, events, path, mode, full_refresh=True)
    counted = f"{path.rstrip('/')}__counts/{uuid.uuid4().hex}"
    landed = events.groupBy(*ACCOUNT_KEYS, month_start("event_date").alias("event_month"),
                            month_start(utc_date("loaded_at")).alias("landed")).agg(F.count("event_id").alias("total_events"))
    write_table(landed, counted, partition_by="event_month", cluster_by=ACCOUNT_KEYS)
    parts = read_table(spark, counted, landed.schema)
    for i, month in enumerate(months):
        refresh_trend(spark, events, path, mode, full_refresh=(i == 0), read_back=False,
                      counts=parts.where(F.col("landed") <= date_literal(month)).drop("landed"))
    remove_own(spark, counted)
    return trend_table(spark, path).read()


def publish_partitioned(trend: DataFrame, path: str) -> DataFrame:
    """Store a trend with one partition per month (the NULL month in its own),
    rows ordered by client and account inside each, and read it back in the
    original column order and types."""
    write_table(trend, path, partition_by="event_month", cluster_by=ACCOUNT_KEYS)
    return read_table(trend.sparkSession, path, TREND)


# -- jobs over a source folder -------------------------------------------------

INCREMENTAL_TREND = "account_engagement_trend_incremental"


def account_engagement_trend_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build the trend over all staged events and store it, replacing it in full."""
    trend = engagement_trend(staged(spark, source_dir, "raw_events"))
    return publish(trend, mart_path(spark, source_dir, "account_engagement_trend", store), TREND)


def incremental_trend_job(spark: SparkSession, source_dir: str, store: str | None = None,
                          mode: str = "seeded") -> DataFrame:
    """Refresh the stored incremental trend from the current events."""
    path = mart_path(spark, source_dir, INCREMENTAL_TREND if mode == "seeded" else f"{INCREMENTAL_TREND}_{mode}",
                     store)
    return refresh_trend(spark, staged(spark, source_dir, "raw_events"), path, mode)


def full_refresh_trend_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the stored incremental trend from all events, discarding what it held."""
    path = mart_path(spark, source_dir, INCREMENTAL_TREND, store)
    return refresh_trend(spark, staged(spark, source_dir, "raw_events"), path, full_refresh=True)


def account_momentum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each account by the change in its latest dated month."""
    return account_momentum(engagement_trend(staged(spark, source_dir, "raw_events")))


def approx_engaged_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct accounts engaged per client and month."""
    return approx_engaged_accounts(staged(spark, source_dir, "raw_events"))


def monthly_trend_backfill_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Replay the incremental refresh over every landing month of the events."""
    path = mart_path(spark, source_dir, "monthly_trend_backfill", store)
    return backfill_trend(spark, staged(spark, source_dir, "raw_events"), path)


def publish_trend_partitioned_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store the full trend month-partitioned and clustered, and read it back."""
    path = mart_path(spark, source_dir, "account_engagement_trend_partitioned", store)
    return publish_partitioned(engagement_trend(staged(spark, source_dir, "raw_events")), path)


# -- reference SQL over the raw tables ---------------------------------------

TREND_CTES = """
monthly as (
    select client_id, account_id, cast(date_trunc('month', event_date) as date) as event_month,
           count(event_id) as total_events
    from stage_events
    group by client_id, account_id, cast(date_trunc('month', event_date) as date)
),
trend as (
    select client_id, account_id, event_month, total_events,
           lag(total_events) over w as prev_month_events,
           total_events - lag(total_events) over w as mom_change
    from monthly
    window w as (partition by client_id, account_id order by event_month asc nulls last)
)"""

ACCOUNT_ENGAGEMENT_TREND_SQL = with_staged_views("select * from trend", TREND_CTES)

ACCOUNT_MOMENTUM_SQL = with_staged_views("""
select client_id, account_id, event_month, total_events, prev_month_events, mom_change,
       case when mom_change > 0 then 'accelerating' when mom_change < 0 then 'dropping_off'
            when mom_change = 0 then 'flat' end as label
from (
    select *, row_number() over (partition by client_id, account_id order by event_month desc) as rn
    from trend where event_month is not null
) t where rn = 1""", TREND_CTES)
