"""Building every live mart in dependency order.

Staging views and the totals of the events come first; each full-refresh mart is then computed into a
staging folder of this run, and only marts whose inputs all computed are
published, replacing their previous contents.  The incremental trend is
refreshed through its own recoverable commit.  A failed mart leaves its
stored table untouched and fails the job after the others are published.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.joins import materialize
from tenantlens.plans import event_totals, marts, trend
from tenantlens.plans.inputs import mart_path, raw
from tenantlens.plans.loading import stage_view
from tenantlens.sources.schemas import TREND
from tenantlens.sources.storage import publish_staged, read_table, remove_own, write_table

LIVE_MARTS = (
    "top_channels_per_client",
    "account_engagement_trend",
    "account_engagement_trend_incremental",
    "efficient_campaigns",
    "top_accounts",
)


# Marts built at once: small marts leave cores idle when run one by one, and
# four concurrent jobs keep a shared cluster busy without starving any of them.
BUILD_THREADS = 4


class MartBuildError(RuntimeError):
    """One or more marts could not be built; the others were published."""


def build_all_marts(spark: SparkSession, source_dir: str, store: str | None = None,
                    threads: int = BUILD_THREADS) -> DataFrame:
    """Stage all sources, build every live mart and report each mart's rows.

    The events are read once, for totals from which every mart starts.  Marts
    depend only on these and the staging views, so up to ``threads`` of them are
    computed at once as concurrent Spark jobs sharing the cluster.
    """
    events = stage_view(spark, raw(spark, source_dir, "raw_events"), "raw_events")
    campaigns = stage_view(spark, raw(spark, source_dir, "raw_campaigns"), "raw_campaigns")
    accounts = stage_view(spark, raw(spark, source_dir, "raw_accounts"), "raw_accounts")

    try:
        totals = materialize(event_totals.event_totals(events))
    except Exception as exc:
        raise MartBuildError(f"marts not built: {sorted(LIVE_MARTS)}") from exc
    by_campaign, by_month = event_totals.by_campaign(totals), event_totals.events_by_month(totals)
    full_refresh = {
        "top_channels_per_client": marts.top_channels(event_totals.recent_revenue(by_campaign), campaigns),
        "account_engagement_trend": trend.with_previous(by_month),
        "efficient_campaigns": marts.compare_campaigns(event_totals.meetings(by_campaign), campaigns),
        "top_accounts": marts.rank_accounts(event_totals.account_revenue(totals), accounts),
    }
    run_dir = mart_path(spark, source_dir, f"_build/{uuid.uuid4().hex}", store)
    incremental_path = mart_path(spark, source_dir, trend.INCREMENTAL_TREND, store)

    def stage(name: str) -> None:
        write_table(full_refresh[name], f"{run_dir}/{name}")

    def refresh(_: str) -> None:
        trend.refresh_trend(spark, events, incremental_path, read_back=False, counts=by_month)

    built, failed = [], {}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        tasks = {pool.submit(stage, name): name for name in full_refresh}
        tasks[pool.submit(refresh, trend.INCREMENTAL_TREND)] = trend.INCREMENTAL_TREND
        for task in as_completed(tasks):
            name = tasks[task]
            try:
                task.result()
                if name in full_refresh:
                    built.append(name)
            except Exception as exc:
                failed[name] = exc

    def publish_one(name: str) -> None:
        publish_staged(spark, f"{run_dir}/{name}", mart_path(spark, source_dir, name, store), full_refresh[name].schema)

    not_published = {}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        tasks = {pool.submit(publish_one, name): name for name in built}
        for task in as_completed(tasks):
            try:
                task.result()
            except Exception as exc:
                not_published[tasks[task]] = exc
    if not_published:
        # The staged rows of a mart that failed to publish are its only new
        # copy, from which the next run writes it, so the run folder stays.
        failed.update(not_published)
        raise MartBuildError(f"marts not built: {sorted(failed)}; staged rows kept in {run_dir}") from next(
            iter(not_published.values()))
    remove_own(spark, run_dir)
    if failed:
        raise MartBuildError(f"marts not built: {sorted(failed)}") from next(iter(failed.values()))

    schemas = {name: df.schema for name, df in full_refresh.items()} | {trend.INCREMENTAL_TREND: TREND}
    counts = [
        read_table(spark, mart_path(spark, source_dir, name, store), schemas[name]).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("mart"), "rows")
        for name in LIVE_MARTS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def build_all_marts_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build every live mart from a source folder."""
    return build_all_marts(spark, source_dir, store)


def _count_sql(name: str, sql: str) -> str:
    return f"select '{name}' as mart, count(*) as rows from ({sql.strip()})"


BUILD_ALL_MARTS_SQL = "\nunion all\n".join([
    _count_sql("top_channels_per_client", marts.TOP_CHANNELS_PER_CLIENT_SQL),
    _count_sql("account_engagement_trend", trend.ACCOUNT_ENGAGEMENT_TREND_SQL),
    _count_sql("account_engagement_trend_incremental", trend.ACCOUNT_ENGAGEMENT_TREND_SQL),
    _count_sql("efficient_campaigns", marts.EFFICIENT_CAMPAIGNS_SQL),
    _count_sql("top_accounts", marts.TOP_ACCOUNTS_SQL),
])
