"""Reading a source folder and publishing marts into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlens.operators.staging import STAGERS
from tenantlens.session import store_for_source
from tenantlens.sources.loaders import read_source
from tenantlens.sources.storage import read_table, write_table


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw table of the source folder, with its declared schema."""
    return read_source(spark, source_dir, table)


def staged(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The staged view of a raw table of the source folder."""
    return STAGERS[table](raw(spark, source_dir, table))


def mart_path(spark: SparkSession, source_dir: str, name: str, store: str | None = None) -> str:
    """Where the mart ``name`` built from ``source_dir`` is stored."""
    return f"{(store or store_for_source(spark, source_dir)).rstrip('/')}/{name}"


def publish(df: DataFrame, path: str, schema: StructType | None = None,
            partition_by=None, cluster_by=None) -> DataFrame:
    """Replace the stored table at ``path`` with ``df`` and return it read back."""
    schema = schema or df.schema
    write_table(df, path, partition_by, cluster_by)
    return read_table(df.sparkSession, path, schema)
