"""Nested JSON export of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Timestamps keep their microseconds and zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, folder: str) -> None:
    """Write `df` as JSON lines to a new `folder`, keeping NULL fields; empty lists stay []."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT).json(folder)


def read_json(spark, folder: str, schema) -> DataFrame:
    """Read back what `export_json` wrote, with the report's schema."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(folder)
