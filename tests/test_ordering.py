"""Global positions equal a single-task row_number on random data with many partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lophoc.operators.ordering import global_position


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 60000, numPartitions=7).select(
        (F.hash("id") % 997).alias("k"), F.col("id").cast("string").alias("id"), F.rand(3).alias("noise")
    )
    order = [F.col("k").desc(), F.col("id").asc()]
    got = global_position(df, order, partitions=16).select("id", "position")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("want"))
    bad = got.join(want, "id").filter(F.col("position") != F.col("want")).count()
    assert got.count() == 60000 and bad == 0
