"""Upload intake: scan a folder of uploaded files and check each against the upload rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.functions.rules import MAX_UPLOAD_BYTES, extension_accepted, file_extension, mime_type


def ingest_files(spark: SparkSession, folder: str, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """(path, size, ext, file_type, accepted, reason) for every file under `folder`.

    Only file metadata is read: the `content` column of the binaryFile
    source is never selected, so no file body is loaded.  A file is
    accepted up to `max_bytes` with an extension that passes the upload
    rule; reason is 'too_large' or 'file_type' otherwise.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", F.col("length").alias("size"), "modificationTime"
    )
    ext = file_extension("path")
    reason = F.when(F.col("size") > max_bytes, F.lit("too_large")).when(~extension_accepted(ext), F.lit("file_type"))
    return files.select(
        "path", "size", ext.alias("ext"), mime_type(ext).alias("file_type"),
        reason.isNull().alias("accepted"), reason.alias("reason"), F.col("modificationTime").alias("modified_at"),
    )
