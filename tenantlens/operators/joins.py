"""Joins whose small side is checked before it is broadcast, and rows dealt to tasks of bounded size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from tenantlens.session import ensure_checkpoint_dir

# Bytes of rows that a broadcast side may hold; above it the join shuffles both sides.
BROADCAST_MAX_BYTES = 64 << 20
# What a row costs in a hash table beside its values.
ROW_BYTES = 32
# Rows that one task groups when nearly every row is a group of its own.
TASK_ROWS = 500_000


def value_bytes(value: Column, kind: DataType) -> Column:
    """Bytes that a value takes, as a long; about 8 for a value of fixed size."""
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value).cast("long") + 8
    elif isinstance(kind, StructType):
        size = reduce(lambda a, b: a + b, [value_bytes(value.getField(f.name), f.dataType) for f in kind.fields], F.lit(8).cast("long"))
    elif isinstance(kind, ArrayType):
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, v: total + value_bytes(v, kind.elementType))
    elif isinstance(kind, MapType):
        size = value_bytes(F.map_keys(value), ArrayType(kind.keyType)) + value_bytes(F.map_values(value), ArrayType(kind.valueType))
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size, F.lit(8).cast("long"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there,
    cutting its lineage; lost executors then never recompute its inputs."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast when its rows take at most
    ``max_bytes`` (by default ``BROADCAST_MAX_BYTES``); otherwise return it for
    a join that shuffles, even where Spark takes it for smaller than it is."""
    limit = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    stored = materialize(df)
    row = reduce(lambda a, b: a + b, [value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields], F.lit(ROW_BYTES).cast("long"))
    size = stored.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored.hint("merge")


def dealt_by(df: DataFrame, *keys: str, task_rows: int | None = None, rows: int | None = None) -> DataFrame:
    """The rows of ``df`` with equal ``keys`` in one task, each of about ``task_rows`` (by default ``TASK_ROWS``) rows.

    Grouping them by the keys needs no further shuffle.  For keys that hardly
    repeat this takes less memory than grouping ``df`` itself, which would first
    group each piece of the input, however many rows that has, and gain nothing.
    ``rows`` may give about how many rows there are, which are then not counted.
    """
    tasks = -(-(df.count() if rows is None else rows) // (task_rows or TASK_ROWS))
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
