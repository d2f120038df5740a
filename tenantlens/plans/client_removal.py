"""Removing a departing client's data from stored tables and the marts built from them.

A store holds copies of the raw tables, laid out as a source folder, and the
marts.  Every table is replaced through the recoverable write, and tables are
changed in an order in which a run that stops between two of them can simply be
repeated: ad spend, which names no client, goes before the campaigns that tell
whose it is, and marts are built last, from what remains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.joins import broadcast_if_small
from tenantlens.plans import marts, trend
from tenantlens.plans.inputs import mart_path, raw
from tenantlens.sources.loaders import source_path
from tenantlens.sources.schemas import RAW_SCHEMAS
from tenantlens.sources.storage import read_table, write_table

CLIENT = "client_000001"
#: In the order in which a client is removed from them.
RAW_TABLES = ("raw_ad_spend", "raw_campaigns", "raw_accounts", "raw_events")
MARTS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "top_channels_per_client": marts.top_channels_per_client_job,
    "account_engagement_trend": trend.account_engagement_trend_job,
    "efficient_campaigns": marts.efficient_campaigns_job,
    "top_accounts": marts.top_accounts_job,
    "campaign_budget_variance": marts.campaign_budget_variance_job,
}


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    return read_table(spark, source_path(store, table), RAW_SCHEMAS[table])


def _build_marts(spark: SparkSession, store: str) -> dict[str, int]:
    """Build every mart from the stored raw tables; the rows of each."""
    return {name: build(spark, store, f"{store}/marts").count() for name, build in MARTS.items()}


def store_tables(spark: SparkSession, source_dir: str, store: str) -> None:
    """Copy the raw tables of a source folder into ``store`` and build the marts from them."""
    for table in RAW_TABLES:
        write_table(raw(spark, source_dir, table), source_path(store, table))
    _build_marts(spark, store)


def rows_without_client(rows: DataFrame, campaigns: DataFrame, client: str) -> DataFrame:
    """The rows of a raw table that stay when ``client`` leaves, repeats included.

    Rows go when their client_id is exactly ``client``.  Ad spend has none: it
    goes when its campaign is one of the client's and of nobody else.
    """
    theirs = F.col("client_id").eqNullSafe(client)
    if "client_id" in rows.columns:
        return rows.where(~theirs)
    owners = campaigns.where("campaign_id is not null").groupBy("campaign_id").agg(F.every(theirs).alias("gone"))
    return rows.join(broadcast_if_small(owners.where("gone").select("campaign_id")), "campaign_id", "left_anti").select(*rows.columns)


def remove_client(spark: SparkSession, store: str, client: str = CLIENT) -> DataFrame:
    """Remove ``client`` from every table of ``store`` and bring the marts in line.

    Returns table_name, rows_before and rows_after.  A table that holds nothing
    of the client is not written, so a second run changes nothing.  A run that
    stopped is completed by the next one, whose report then starts from what it
    found.
    """
    marts_before = {name: read_table(spark, f"{store}/marts/{name}").count() for name in MARTS}
    report = []
    for table in RAW_TABLES:
        rows = _stored(spark, store, table)
        kept = rows_without_client(rows, _stored(spark, store, "raw_campaigns"), client)
        before, after = rows.count(), kept.count()
        if after < before:
            write_table(kept, source_path(store, table))
        report.append((table, before, after))
    report += [(name, marts_before[name], after) for name, after in _build_marts(spark, store).items()]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long")


def remove_client_job(spark: SparkSession, source_dir: str, store: str | None = None, client: str = CLIENT) -> DataFrame:
    """Store the tables of a source folder with their marts, then remove a client from all of them."""
    store = mart_path(spark, source_dir, "client_removal", store)
    store_tables(spark, source_dir, store)
    return remove_client(spark, store, client)


_MART_SQL = {
    "top_channels_per_client": marts.TOP_CHANNELS_PER_CLIENT_SQL,
    "account_engagement_trend": trend.ACCOUNT_ENGAGEMENT_TREND_SQL,
    "efficient_campaigns": marts.EFFICIENT_CAMPAIGNS_SQL,
    "top_accounts": marts.TOP_ACCOUNTS_SQL,
    "campaign_budget_variance": marts.CAMPAIGN_BUDGET_VARIANCE_SQL,
}
_COUNTS_SQL = "\nunion all\n".join(
    [f"select '{table}' as table_name, count(*) as n from {table}" for table in RAW_TABLES]
    + [f"select '{name}' as table_name, count(*) as n from ({sql.strip()})" for name, sql in _MART_SQL.items()])

# The remaining rows take the names of the raw tables, so the marts' own SQL reads them.
REMOVE_CLIENT_SQL = f"""
select table_name, before.n as rows_before, after.n as rows_after
from ({_COUNTS_SQL}) as before
join (
    with raw_events as (select * from main.raw_events where client_id is distinct from '{CLIENT}'),
    raw_campaigns as (select * from main.raw_campaigns where client_id is distinct from '{CLIENT}'),
    raw_accounts as (select * from main.raw_accounts where client_id is distinct from '{CLIENT}'),
    raw_ad_spend as (
        select * from main.raw_ad_spend as s
        where not exists (select 1 from main.raw_campaigns as c where c.campaign_id = s.campaign_id and c.client_id = '{CLIENT}')
            or exists (select 1 from raw_campaigns as c where c.campaign_id = s.campaign_id)
    )
    {_COUNTS_SQL}
) as after using (table_name)
"""
