"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  New
rows are reduced to one per digest, anti-joined with the index bucket by
bucket (the index is never shuffled), and appended.  Of equal texts in one
call the row with the largest doc_id stays, unless an earlier call has already
indexed the text: then the earlier document stays.  Adding the same documents
again, as after a failure, keeps the same ones.

Null text counts as empty, and all empty texts are equal.  Repeated rows are
counted as often as they occur.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.llm.common import read_table, text_of, written
from lophoc.session import new_output_dir

#: Ways in which the rows of one digest are spread when they look up their result.
SPREAD = 16


class DigestIndex:
    """Digests of all texts added so far, in a folder that later sessions can open again."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet LOCATION '{path}'"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows = rows.select("digest", "keep_id").repartition(self.buckets, "digest")
        rows.write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add `docs` to the index; per row: doc_id, keep_id, group_size (equal rows in this call), kept, digest."""
    digests = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.sha2(text_of(), 256)).alias("digest"))
    digests = written(digests, "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    known = index.entries()
    seen = written(known.join(groups.select("digest"), "digest", "left_semi"), "known-digests")
    index.append(groups.join(known, "digest", "left_anti"))

    # Rows that are alone need no look-up; the others are spread, so that one popular text is no single task's work.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt")
    found = groups.filter("group_size > 1").join(seen.withColumnRenamed("keep_id", "earlier_id"), "digest", "full")
    found = found.select("digest", F.coalesce("earlier_id", "keep_id").alias("keep_id"), "group_size", salts)
    rows = digests.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    out = rows.join(found, ["digest", "salt"], "left")
    keep = F.coalesce(out["keep_id"], out["doc_id"])
    return out.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "digest",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, starting from an empty index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, new_output_dir(spark, "digest-index"), buckets)
    out = deduplicate(read_table(spark, folder, "documents"), index)
    return out.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
