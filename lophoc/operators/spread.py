"""Joining many rows to a small table on a key that a large share of them may carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str = "student_id", how: str = "inner") -> DataFrame:
    """Join `rows` to `lookup` on `key`, dealing the rows of each key into PARTS by a hash of their `by` column.

    The school-wide class then fills many tasks instead of one, whatever comes
    before or after the join.  `lookup` is repeated PARTS times, so it should be
    the much smaller side: classes, exams or deleted ids.  `how` is inner or left.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    repeated = lookup.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(PARTS)])))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
