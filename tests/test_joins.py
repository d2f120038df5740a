"""Which sides of a join are broadcast, and how rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tenantlens.operators.joins import broadcast_if_small, dealt_by, value_bytes


def test_few_wide_rows_are_not_broadcast(spark):
    big = spark.range(5000).withColumn("k", F.col("id") % 50)
    for repeat, broadcast in ((10, True), (100_000, False)):
        side = spark.range(20).select(F.col("id").alias("k"), F.array(F.struct(F.repeat(F.lit("x"), repeat).alias("text"))).alias("texts"))
        joined = big.join(broadcast_if_small(side, max_bytes=1 << 20), "k")
        assert joined.count() == 2000
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()) == broadcast


def test_sizes_of_nested_values(spark):
    row = spark.sql("select 'abc' s, cast(null as string) n, array('a', 'bc') a, named_struct('x', 1, 'y', 'four') t, map('k', 2L) m, 1.5D d")
    sizes = row.select(*[value_bytes(F.col(f.name), f.dataType).alias(f.name) for f in row.schema.fields]).first().asDict()
    assert sizes == {"s": 11, "n": 8, "a": 8 + 9 + 10, "t": 8 + 8 + 12, "m": 8 + 9 + 8 + 8, "d": 8}


def test_dealt_rows_fill_tasks_of_the_given_size_and_keep_equal_keys_together(spark):
    rows = spark.range(2_000).select((F.col("id") % 1_000).cast("string").alias("k"))
    dealt = dealt_by(rows, "k", task_rows=50)
    assert dealt.rdd.getNumPartitions() == 40
    tasks = dealt.withColumn("task", F.spark_partition_id()).groupBy("k").agg(F.countDistinct("task").alias("n"), F.count("task").alias("rows"))
    assert {(r.n, r.rows) for r in tasks.collect()} == {(1, 2)}
