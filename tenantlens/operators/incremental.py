"""Incremental maintenance of keyed tables: lookback cutoff, upserts and
column sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Cutoff used when the target holds no dated month: everything is recomputed.
EMPTY_TARGET_CUTOFF = dt.date(1900, 1, 1)


class DuplicateBatchKey(ValueError):
    """A merge batch holds one key more than once."""


def lookback_cutoff(target: DataFrame, period: str = "event_month", months: int = 2) -> DataFrame:
    """One row: the latest non-NULL ``period`` of the target (NULL when there
    is none) and the cutoff ``months`` calendar months before it, or
    1900-01-01 when there is no latest period.  The window therefore spans
    ``months + 1`` calendar months up to the latest, plus anything later."""
    latest = target.agg(F.max(period).alias("latest_month"))
    return latest.select(
        "latest_month",
        F.coalesce(F.add_months("latest_month", -months), F.lit(EMPTY_TARGET_CUTOFF)).alias("cutoff"),
    )


def cutoff_date(target: DataFrame, period: str = "event_month", months: int = 2) -> dt.date:
    """The cutoff as a Python date, so the batch filter reaches the scan as a
    literal.  Only this single value returns to the driver."""
    return lookback_cutoff(target, period, months).first()["cutoff"]


def upsert_delete_insert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.  A
    stored row whose key is absent from the batch stays unchanged.  Keys
    compare NULL-safe, so a NULL key value (such as an undated month) is
    replaced like any other.

    Both sides are read once and meet in one window, which shuffles neither
    of them when both are already partitioned by some of the keys."""
    rows = target.withColumn("__new", F.lit(False)).unionByName(batch.withColumn("__new", F.lit(True)))
    replaced = F.max("__new").over(Window.partitionBy(*keys))
    return rows.withColumn("__replaced", replaced).where(F.col("__new") | ~F.col("__replaced")).drop("__new", "__replaced")


def assert_unique_keys(batch: DataFrame, keys) -> None:
    """Fail when a merge batch holds one key more than once."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateBatchKey(f"batch holds key {tuple(dup[0][k] for k in keys)} more than once")


def upsert_merge(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Keyed merge: a target row with a batch key is replaced by the batch
    row, new keys are inserted, other rows stay.  The batch must hold each
    key once."""
    assert_unique_keys(batch, keys)
    return upsert_delete_insert(target, batch, keys)


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """The target with exactly ``schema``'s columns in its order: columns it
    lacks are NULL, columns the schema lacks are dropped, types are cast."""
    have = set(target.columns)
    return target.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def same_columns(found: StructType, wanted: StructType, ignore=()) -> bool:
    """Whether two schemas hold the same column names with the same types
    (columns in ``ignore`` are compared by name only)."""
    a = {f.name: f.dataType for f in found.fields}
    b = {f.name: f.dataType for f in wanted.fields}
    if set(a) != set(b):
        return False
    return all(a[n] == b[n] for n in b if n not in ignore)
