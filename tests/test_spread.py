"""A very common key fills many tasks, and the join still gives what a plain one gives."""

import pytest
from pyspark.sql import functions as F

from lophoc.operators.spread import PARTS, spread_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(spark, how):
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x"), (None, "x"), ("c", "y"), ("d", None), ("e", "z")], "student_id string, class_id string")
    lookup = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "class_id string, n int")
    assert sorted(map(str, spread_join(rows, lookup, "class_id", how=how).collect())) == sorted(map(str, rows.join(lookup, "class_id", how).collect()))


def test_a_common_key_is_dealt_over_many_tasks(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("student_id"), F.lit("all").alias("class_id"))
    lookup = spark.createDataFrame([("all", 1)], "class_id string, n int").hint("merge")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 4 * PARTS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in spread_join(rows, lookup, "class_id").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 4
