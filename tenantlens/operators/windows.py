"""Period-over-period and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact sum type of a peer mean: 26 integer digits (any cost of a
# decimal(28,6) budget, summed over thousands of peers) and 12 decimals.
PEER_SUM = DecimalType(38, 12)


def previous_period(df: DataFrame, keys, period: str, value: str, name: str) -> DataFrame:
    """``value`` of the previous existing row in ``period`` order within
    ``keys`` (gaps are not filled); NULL on each group's first row.  A NULL
    period sorts after every dated one."""
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(period))
    return df.withColumn(name, F.lag(value).over(w))


def peer_average(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    """Mean of the non-NULL ``value`` over all rows with equal ``keys`` (NULL
    keys grouped together), the row itself included, repeated on each row;
    NULL when the group has no value.

    Computed as a grouped aggregate joined back rather than an unordered
    window, so a peer group holding a large share of the rows is reduced by
    partial aggregation instead of landing in one task; adaptive execution
    splits a skewed join partition or broadcasts the small averages.
    """
    keys = list(keys)
    peer_names = {k: f"__peer_{k}" for k in keys}
    # Summed as exact decimals, so the mean does not depend on the order in
    # which partitions are combined; reruns give identical values.
    exact = F.col(value).cast(PEER_SUM)
    peers = df.groupBy(*[F.col(k).alias(peer_names[k]) for k in keys]).agg(
        F.try_divide(F.sum(exact), F.count(exact)).cast("double").alias(name))
    cond = [df[k].eqNullSafe(peers[peer_names[k]]) for k in keys]
    return df.join(peers, cond, "left").select(*[df[c] for c in df.columns], peers[name])
