"""Shared steps of the corpus jobs: reading a table, cutting lineage, sized broadcasts, bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.joins import broadcast_if_small as lookup
from tenantlens.operators.joins import materialize as saved

__all__ = ["bound_batches", "lookup", "read_table", "saved"]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Text that Spark hands to Python at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Set the session's limit on the bytes of an Arrow batch to BATCH_BYTES.

    Thousands of long texts in one batch take several times their size in each
    running task.  The setting stays, because Spark reads it when a query runs.
    """
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
