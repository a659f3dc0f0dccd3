"""Positions in a global order without moving all rows into one task.

A window with no PARTITION BY sorts every row in one task.  Instead the
rows are range-partitioned on the sort key and sorted inside each
partition; each row gets its partition and its place inside it; that
assignment is checkpointed (written once to the shared checkpoint folder),
and every row is shifted by the number of rows in the partitions before
its own.  The per-partition counts are one row per partition, so the
offset table has a proven bound (the partition count) and is broadcast.

The checkpoint matters for correctness: range bounds come from sampling,
and two evaluations of the same range shuffle could sample differently.
Reading one written assignment in both the counting and the numbering
branch keeps them consistent, and also survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lophoc.session import shared_dir

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row in `order`, which must be a total order.

    Runs a job at call time: the range-partitioned rows are checkpointed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - part.cast("long") * F.lit(_PARTITION_SHIFT) + F.lit(1))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_before")
