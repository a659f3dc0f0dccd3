"""Reading inputs and writing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, limit: str = "4m") -> Iterator[None]:
    """Jobs run inside hand their rows to Python in batches of about `limit` bytes.

    A batch is held several times over, in Spark and in each Python worker, and by default it has up to 10,000 texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats one step only.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    with small_batches(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt_anew(lookup: DataFrame) -> DataFrame:
    """An aggregated table, shuffled once more before it is joined on its own keys.

    Spark splits the rows of a very common key only where both sides were shuffled for the join alone;
    the table has one row per key, so this costs little.
    """
    return lookup.hint("rebalance")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about `max_bytes` of text; a longer text stands alone.

    Yields first row, row after the last, the run's UTF-8 bytes, and each row's offsets in them.
    The column must hold no nulls.
    """
    texts = batch.column(column).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
