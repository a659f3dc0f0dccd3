"""Bulk change jobs.

Every job takes the table bundle and a DataFrame of change requests, each
with a unique `seq`, and returns a `ChangeResult`: the new versions of the
tables it changes, the rejected requests as (seq, reason), and a report of
what it did.  Nothing is changed in place; `save_change` writes the new
tables to a new folder.  A job that only adds rows writes just those, and
`with_added` reads a table together with them.

Request order follows the rules of one-at-a-time processing applied to a
whole set: within one call the last update of a key wins (earlier ones are
'superseded'), and the first insert of a unique key wins (later ones are
rejected as if the key were already taken).  Ids of new rows are derived
from the request's natural key and `as_of`, so a rerun or a recomputed
partition gives the same ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables, read_table, table_path, write_tables


@dataclass
class ChangeResult:
    """New tables, rejected requests (seq, reason), a report, optional extra outputs,
    and `shared`: intermediate results that several outputs read, kept in the
    cache while the outputs are written so they are computed once.

    `added` holds the new rows of those tables that otherwise stay as they
    are.  A report that is a function gets the new tables once they are
    written, and can count them instead of repeating the change."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    report: DataFrame | Callable[[dict[str, DataFrame]], DataFrame] | None
    extra: dict[str, DataFrame] = field(default_factory=dict)
    shared: list[DataFrame] = field(default_factory=list)
    added: dict[str, DataFrame] = field(default_factory=dict)


def appended(t: Tables, **new: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """`tables` and `added` of a ChangeResult that adds rows to the named tables and changes nothing else."""
    old = t.as_dict()
    whole = {name: old[name].select(*[f.name for f in SCHEMAS[name].fields]).unionByName(rows) for name, rows in new.items()}
    return {"tables": whole, "added": new}


def with_added(spark: SparkSession, t: Tables, out_dir: str, names: list[str]) -> Tables:
    """The bundle with the rows that a saved change under `out_dir` added to the named tables."""
    rows = {name: read_table(spark, f"{out_dir}/added", name) for name in names}
    return t.with_tables(**appended(t, **rows)["tables"])


def row_losses(before: dict[str, DataFrame], after: dict[str, DataFrame], cleared: dict[str, str] | None = None) -> DataFrame:
    """(table_name, removed, changed) of tables that lost rows or, in one column, values.

    `cleared` names that column per table; a table in it must have kept all its
    rows.  Everything comes from counts, which need no join and, for plain
    files, no column.
    """
    cleared = cleared or {}

    def count(name: str, df: DataFrame, sign: int) -> DataFrame:
        empty = F.count_if(F.col(cleared[name]).isNull()) if name in cleared else F.lit(0)
        return df.agg((F.count("*") * sign).alias("removed"), (empty * -sign).cast("bigint").alias("changed")).select(
            F.lit(name).alias("table_name"), "removed", "changed"
        )

    counts = [count(name, df, sign) for name in after for df, sign in ((before[name], 1), (after[name], -1))]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("removed").alias("removed"), F.sum("changed").alias("changed")
    )


def rejected(df: DataFrame, reason: Column) -> DataFrame:
    """(seq, reason) of the rows of `df` with a non-NULL reason."""
    return df.select(F.col("seq").cast("bigint").alias("seq"), reason.alias("reason")).filter(F.col("reason").isNotNull())


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The first check (name, broken) that holds, or NULL."""
    out = F.lit(None).cast("string")
    for name, broken in reversed(checks):
        out = F.when(F.coalesce(broken, F.lit(True)), F.lit(name)).otherwise(out)
    return out


def with_rank(df: DataFrame, keys: list[str], descending: bool = False, name: str = "_rank") -> DataFrame:
    """Add `name` = 1 for the first request of each key in seq order (the last, if
    descending) and 2 for the others.

    The first seq of each key is a partial aggregate, joined back on the
    unique (key, seq) pair; a key that holds a large share of the requests
    is therefore never sorted or held in one task, as a window over the key
    would be.  NULL keys form one key.
    """
    pick = F.max("seq") if descending else F.min("seq")
    firsts = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(pick.alias("_pick"))
    cond = [df[k].eqNullSafe(firsts[f"_key{i}"]) for i, k in enumerate(keys)] + [df["seq"] == firsts["_pick"]]
    joined = df.join(firsts, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.when(firsts["_pick"].isNotNull(), 1).otherwise(2).alias(name))


def as_of_lit(as_of) -> Column:
    """`as_of` as a timestamp; a timezone-aware datetime gives the same instant in every session zone."""
    return F.lit(as_of).cast("timestamp")


def no_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "seq bigint, reason string")


def save_change(spark: SparkSession, result: ChangeResult, out_dir: str, whole: bool = False) -> DataFrame | None:
    """Write the new tables, the rejects, extra outputs and the report under `out_dir`.

    Of a table that only gains rows, these are written to `<out_dir>/added`;
    with `whole`, such a table is written in full like the others.

    Returns the report read back from its files, so later steps start from
    written data and not from the whole lineage of the job.  The job's shared
    intermediates are cached (memory, spilling to disk) only while writing;
    a lost cached block is recomputed from its lineage.
    """
    for df in result.shared:
        df.persist()
    try:
        tables = {name: df for name, df in result.tables.items() if whole or name not in result.added}
        write_tables(tables, out_dir)
        if not whole:
            write_tables(result.added, f"{out_dir}/added")
        result.rejects.write.mode("errorifexists").parquet(table_path(out_dir, "_rejects"))
        for name, df in result.extra.items():
            df.write.mode("errorifexists").parquet(table_path(out_dir, f"_{name}"))
        report = result.report
        if callable(report):
            report = report({name: read_table(spark, out_dir, name) for name in tables})
        if report is not None:
            report.write.mode("errorifexists").parquet(table_path(out_dir, "_report"))
    finally:
        for df in result.shared:
            df.unpersist()
    if report is None:
        return None
    return spark.read.parquet(table_path(out_dir, "_report"))
