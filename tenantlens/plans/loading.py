"""Loading landing files into raw tables, and the staged views.

Loads apply the declared schemas without inference and keep every row as
delivered: repeats, NULLs, odd case and spacing, non-ASCII text.  A value
that does not parse, or a file whose columns differ, fails the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.staging import STAGERS
from tenantlens.plans.inputs import mart_path
from tenantlens.sources.loaders import load_raw, read_source, source_path
from tenantlens.sources.schemas import RAW_SCHEMAS
from tenantlens.sources.storage import read_table, replace_tables, write_table


def load_table(spark: SparkSession, path: str, table: str, target: str, fmt: str | None = None) -> DataFrame:
    """Load landing files of raw ``table`` with its declared schema and
    replace the raw table at ``target``; returns the stored rows."""
    write_table(load_raw(spark, path, RAW_SCHEMAS[table], fmt), target)
    return read_table(spark, target, RAW_SCHEMAS[table])


def load_raw_events(spark: SparkSession, path: str, target: str, fmt: str | None = None) -> DataFrame:
    """Load raw event files (Parquet or headed CSV) into the raw events table."""
    return load_table(spark, path, "raw_events", target, fmt)


def load_seed_tables(spark: SparkSession, campaigns_path: str, accounts_path: str, target_dir: str,
                     fmt: str | None = None) -> DataFrame:
    """Load the campaign and account seed files into raw tables, replacing
    both in full; one row per table with the rows it now holds.  If either
    file fails to load, both tables stay as they were."""
    paths = {"raw_campaigns": campaigns_path, "raw_accounts": accounts_path}
    targets = {table: f"{target_dir.rstrip('/')}/{table}" for table in paths}
    replace_tables({targets[t]: load_raw(spark, path, RAW_SCHEMAS[t], fmt) for t, path in paths.items()})
    counts = []
    for table, target in targets.items():
        stored = read_table(spark, target, RAW_SCHEMAS[table])
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(table).alias("table_name"), "rows_loaded"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def load_ad_spend(spark: SparkSession, path: str, view: str = "raw_ad_spend", fmt: str | None = None) -> DataFrame:
    """Register the agency's daily spend export as a source view with its
    declared schema; the rows are read in place, as delivered."""
    load_raw(spark, path, RAW_SCHEMAS["raw_ad_spend"], fmt).createOrReplaceTempView(view)
    return spark.table(view)


def stage_view(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Expose the staged form of a raw table as a session view (not stored)."""
    name = "stage_" + table.removeprefix("raw_")
    STAGERS[table](raw).createOrReplaceTempView(name)
    return spark.table(name)


# -- jobs over a source folder -------------------------------------------------

def load_raw_events_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return load_raw_events(spark, source_path(source_dir, "raw_events"),
                           mart_path(spark, source_dir, "raw/raw_events", store))


def load_seed_tables_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    return load_seed_tables(spark, source_path(source_dir, "raw_campaigns"), source_path(source_dir, "raw_accounts"),
                            mart_path(spark, source_dir, "raw", store))


def load_ad_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_ad_spend(spark, source_path(source_dir, "raw_ad_spend"))


def _stage_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return stage_view(spark, read_source(spark, source_dir, table), table)

    job.__name__ = "stage_" + table.removeprefix("raw_") + "_job"
    job.__doc__ = f"The staged view of {table}, registered in the session."
    return job


stage_events_job = _stage_job("raw_events")
stage_campaigns_job = _stage_job("raw_campaigns")
stage_accounts_job = _stage_job("raw_accounts")
stage_ad_spend_job = _stage_job("raw_ad_spend")

LOAD_SEED_TABLES_SQL = """
select 'raw_campaigns' as table_name, count(*) as rows_loaded from raw_campaigns
union all
select 'raw_accounts' as table_name, count(*) as rows_loaded from raw_accounts"""
LOAD_RAW_EVENTS_SQL = "select * from raw_events"
LOAD_AD_SPEND_SQL = "select * from raw_ad_spend"
