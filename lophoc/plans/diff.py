"""What a change did to each table: rows removed and rows changed, matched by id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table_name, removed, changed): ids gone, and kept ids with any value changed.

    Both sides are joined once on id (a full outer join, so added rows are
    counted too, as `added`); values are compared NULL-safely.
    """
    cols = [c for c in before.columns if c != "id"]
    a = before.select("id", F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"))
    b = after.select("id", F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"))
    j = a.join(b, "id", "full_outer")
    both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    return j.agg(
        F.count_if(F.col("_in_new").isNull()).alias("removed"),
        F.count_if(both & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        F.count_if(F.col("_in_old").isNull()).alias("added"),
    ).select(F.lit(name).alias("table_name"), F.col("removed").cast("bigint"), F.col("changed").cast("bigint"),
             F.col("added").cast("bigint"))


def diff_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_diff(n, before[n], after[n]) for n in after])


def save_with_diff(spark, result, before: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a change job's tables, then report what changed in each table.

    The comparison reads the written tables back instead of recomputing the
    job, so each table is compared from files on both sides.
    """
    from lophoc.changes import save_change
    from lophoc.sources.tables import read_table, table_path

    result.report = None
    save_change(spark, result, out_dir)
    after = {n: read_table(spark, out_dir, n) for n in result.tables}
    diff_report({n: before[n] for n in after}, after).write.parquet(table_path(out_dir, "_report"))
    return spark.read.parquet(table_path(out_dir, "_report"))
