"""Ranking and top-k per group.

A rank filtered by a literal k is planned as a partial WindowGroupLimit
before the shuffle, so each map task sends at most k rows per group, however
large the group is.  Numbering without a cut (``number_within``) runs on a
range-partitioned sort, so a large group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys, order):
    return Window.partitionBy(*keys).orderBy(*order)


def rank_within(df: DataFrame, keys, measure: str, name: str = "rank") -> DataFrame:
    """Descending rank of ``measure`` within ``keys``; ties share a rank and
    leave a gap; NULL measures rank last.  The rank is a long."""
    w = _window(keys, [F.desc_nulls_last(measure)])
    return df.withColumn(name, F.rank().over(w).cast("long"))


def top_k_with_ties(df: DataFrame, keys, measure: str, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most k within ``keys``; ties can give more than k rows."""
    w = _window(keys, [F.desc_nulls_last(measure)])
    return (
        df.withColumn(name, F.rank().over(w))
        .where(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("long"))
    )


def top_k_exact(df: DataFrame, keys, order, k: int, name: str = "row_number") -> DataFrame:
    """At most k rows per group, numbered 1..k in ``order`` (which should end
    in a tie-break so the numbering is deterministic)."""
    w = _window(keys, order)
    return (
        df.withColumn(name, F.row_number().over(w))
        .where(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("long"))
    )


def top_k_global(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows of the whole table in ``order``; each task keeps its
    own first k and only those reach the final merge."""
    return df.orderBy(*order).limit(k)


def number_within(df: DataFrame, keys, order, name: str = "row_number", checkpoint=None,
                  partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within ``keys`` in ``order``, with no cut,
    without sending a whole group to one task.

    Rows are range-partitioned and sorted on (keys, order), so a group that
    holds a large share of the rows spans many tasks.  Each row takes its
    task's id and its position in the task; per task and group, the row
    count gives an offset that the group's later tasks add.  ``order`` must
    end in a tie-break that makes the order total, so the numbering is
    deterministic.  The tagged rows are materialized (``checkpoint``, by
    default ``operators.joins.materialize``) so positions are computed once.
    ``partitions`` fixes the number of sort tasks (by default Spark's).
    """
    from tenantlens.operators.joins import materialize

    keys = list(keys)
    sort_cols = [F.asc_nulls_first(k) for k in keys] + list(order)
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    tagged = (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn("__task", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    tagged = (checkpoint or materialize)(tagged)
    per_task = tagged.groupBy("__task", *keys).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__pos").alias("__first")
    )
    earlier = Window.partitionBy(*keys).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col("__task").alias("__o_task"),
        *[F.col(k).alias(f"__o_{k}") for k in keys],
        "__first",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"),
    )
    cond = [F.col("__task") == F.col("__o_task")] + [F.col(k).eqNullSafe(F.col(f"__o_{k}")) for k in keys]
    number = (F.col("__offset") + (F.col("__pos") - F.col("__first")) + 1).cast("long")
    return tagged.join(offsets, cond, "inner").select(*df.columns, number.alias(name))
