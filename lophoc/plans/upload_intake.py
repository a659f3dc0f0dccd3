"""Register a folder of uploaded files as documents."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult
from lophoc.changes.documents import add_documents
from lophoc.operators.ordering import global_position
from lophoc.sources.files import ingest_files
from lophoc.sources.tables import Tables


def document_upload_intake(spark: SparkSession, t: Tables, folder: str, as_of, uploaded_by: str | None = None) -> ChangeResult:
    """Scan `folder`, accept or reject each file by size and extension, and register accepted files.

    A file in a sub-folder named after an existing class is registered for
    that class; other files are school-wide.  The title is the file name
    without its extension.  The report lists every scanned file with its
    outcome and, when registered, the new document id.
    """
    intake = ingest_files(spark, folder)
    parent = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1)
    classes = t.classes.select(F.col("id").alias("_parent"), F.col("id").alias("class_id"))
    requests = global_position(intake.filter("accepted"), [F.col("path").asc()], name="seq").withColumn("_parent", parent).join(
        classes, "_parent", "left"
    ).select(
        "seq", "path",
        F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.[^.]*$", "").alias("title"),
        F.lit(None).cast("string").alias("description"), "class_id", F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("string").alias("subject_id"), F.lit(uploaded_by).cast("string").alias("uploaded_by"),
        F.col("path").alias("file_path"),
    )
    added = add_documents(t, requests, as_of)
    registered = added.report.select("path", F.col("id").alias("document_id"))
    added.report = intake.join(registered, "path", "left").select(
        "path", "size", "ext", "file_type", "accepted", "reason", "document_id"
    )
    return added
