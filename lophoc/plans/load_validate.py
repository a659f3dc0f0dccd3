"""Read every school table with its declared schema, check it, and save a validated copy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lophoc.sources.schemas import SCHEMAS, TABLE_NAMES
from lophoc.sources.tables import read_table, table_path


class SchemaMismatch(ValueError):
    """A table's file lacks a declared column or holds it with another type."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare the schema in the footer of every part file of a table with the declared one."""
    files = spark.read.parquet(table_path(root, name)).inputFiles()
    with ThreadPoolExecutor(8) as pool:
        for schema in pool.map(lambda file: spark.read.parquet(file).schema, files):
            _compare(name, schema)


def _compare(name: str, schema: StructType) -> None:
    found = {f.name: f.dataType for f in schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name].simpleString() != field.dataType.simpleString():
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def load_and_validate_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Check every table against its declared schema and write a copy of each under `out_dir`.

    Only declared columns are read or written, so credential columns never
    leave the input.  No row is dropped, repaired or deduplicated.  Returns
    (table_name, row_count) counted from the written copies.
    """
    if out_dir.rstrip("/") == root.rstrip("/"):
        raise ValueError("the validated copy must go to a new folder, not over its input")
    for name in TABLE_NAMES:
        check_schema(spark, root, name)
    for name in TABLE_NAMES:
        read_table(spark, root, name).write.mode("errorifexists").parquet(table_path(out_dir, name))
    counts = [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(out_dir, name)).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


LOAD_AND_VALIDATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in TABLE_NAMES
)
