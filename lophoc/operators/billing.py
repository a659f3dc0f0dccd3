"""Tuition billing reports: batches, bills, collection and statements.

A bill (tuitions row) has no amount of its own; it costs the amount of its
batch.  Bills are counted per batch with partial aggregation before any
join, so the school-wide batch that holds a large share of all bills is
reduced map-side to one row per task instead of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.functions.formatting import format_date, format_vnd, paid_label, settled_label
from lophoc.operators.membership import students
from lophoc.sources.tables import Tables

TOTAL = "decimal(25,2)"


def bill_counts(tuitions: DataFrame) -> DataFrame:
    """(batch_id, bill_count, paid_count) from the bills; 'paid' is case-sensitive."""
    return tuitions.groupBy("batch_id").agg(
        F.count("*").alias("bill_count"),
        F.count_if(F.col("status") == "paid").alias("paid_count"),
    )


def collection_report(batches: DataFrame, classes: DataFrame, tuitions: DataFrame) -> DataFrame:
    """Per batch of an existing class: bills, expected, collected and outstanding money."""
    counts = bill_counts(tuitions)
    named = batches.join(classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name")), "class_id")
    joined = named.join(counts, named["id"] == counts["batch_id"], "left")
    n = F.coalesce(F.col("bill_count"), F.lit(0))
    paid = F.coalesce(F.col("paid_count"), F.lit(0))
    expected = (F.col("amount") * n).cast(TOTAL)
    collected = (F.col("amount") * paid).cast(TOTAL)
    return joined.select(
        named["id"].alias("batch_id"),
        "title",
        "class_name",
        n.cast("bigint").alias("student_count"),
        expected.alias("expected"),
        collected.alias("collected"),
        (expected - collected).cast(TOTAL).alias("outstanding"),
    )


def batch_collection_report(t: Tables) -> DataFrame:
    """Expected, collected and outstanding money of every batch whose class exists.

    Empty batches give zeros, negative amounts negative money, and bills of
    unknown batches count nowhere.
    """
    return collection_report(t.tuition_batches, t.classes, t.tuitions)


BATCH_COLLECTION_REPORT_SQL = """
SELECT b.id AS batch_id, b.title, c.name AS class_name,
       (SELECT count(*) FROM tuitions x WHERE x.batch_id = b.id)::BIGINT AS student_count,
       CAST(b.amount * (SELECT count(*) FROM tuitions x WHERE x.batch_id = b.id) AS DECIMAL(25,2)) AS expected,
       CAST(b.amount * (SELECT count(*) FROM tuitions x WHERE x.batch_id = b.id AND x.status = 'paid') AS DECIMAL(25,2)) AS collected,
       CAST(b.amount * (SELECT count(*) FROM tuitions x WHERE x.batch_id = b.id AND x.status <> 'paid') AS DECIMAL(25,2)) AS outstanding
FROM tuition_batches b JOIN classes c ON c.id = b.class_id
"""


def class_batches(t: Tables) -> DataFrame:
    """Every batch, whether or not its class exists, with its number of bills."""
    counts = bill_counts(t.tuitions).select("batch_id", "bill_count")
    b = t.tuition_batches
    return b.join(counts, b["id"] == counts["batch_id"], "left").select(
        "class_id", "id", "title", "amount", "created_at",
        F.coalesce(F.col("bill_count"), F.lit(0)).cast("bigint").alias("student_count"),
    )


def _bills_with_batch(t: Tables) -> DataFrame:
    batches = t.tuition_batches.select(
        F.col("id").alias("batch_id"), "title", "amount", F.col("created_at").alias("batch_created_at")
    )
    return t.tuitions.join(batches, "batch_id")


def student_tuitions(t: Tables) -> DataFrame:
    """Each bill of an existing batch with the batch's title, amount and creation time."""
    return _bills_with_batch(t).select(
        "student_id", "id", "status", "paid_at", "title", "amount", F.col("batch_created_at").alias("created_at")
    )


STUDENT_TUITIONS_SQL = """
SELECT t.student_id, t.id, t.status, t.paid_at, b.title, b.amount, b.created_at
FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id
"""


def student_tuition_statement(t: Tables, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """Bills formatted for display: Vietnamese money, a paid label and local dates."""
    return _bills_with_batch(t).select(
        "student_id",
        "id",
        "title",
        format_vnd("amount").alias("amount_label"),
        paid_label("status").alias("status_label"),
        format_date("paid_at", zone).alias("paid_date_label"),
        format_date("batch_created_at", zone).alias("notice_date_label"),
    )


def batch_roster(t: Tables) -> DataFrame:
    """Every bill of a known user with the user's name as stored, without reconciling."""
    users = t.users.select(F.col("id").alias("student_id"), F.col("full_name").alias("student_name"))
    return t.tuitions.join(users, "student_id").select("batch_id", "id", "status", "paid_at", "student_name")


BATCH_ROSTER_SQL = """
SELECT t.batch_id, t.id, t.status, t.paid_at, u.full_name AS student_name
FROM tuitions t JOIN users u ON u.id = t.student_id
"""


def latest_batch(t: Tables) -> DataFrame:
    """The newest batch of each class; a NULL creation time counts as newest, ties to the smallest id.

    A min over a sort key is a partial aggregate, so it needs no sort of all
    batches of a class.
    """
    b = t.tuition_batches
    order_key = F.struct(
        F.when(F.col("created_at").isNull(), 0).otherwise(1).alias("k0"),
        (-F.unix_micros("created_at")).alias("k1"),
        F.col("id").alias("k2"),
    )
    row = F.struct("id", "title", "amount", "created_at")
    return b.groupBy("class_id").agg(F.min_by(row, order_key).alias("b")).select("class_id", "b.*")


LATEST_BATCH_SQL = """
SELECT class_id, id, title, amount, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY created_at DESC NULLS FIRST, id) AS rn
  FROM tuition_batches) WHERE rn = 1
"""


def unpaid_counts(tuitions: DataFrame) -> DataFrame:
    """(student_id, unpaid_count): bills with status exactly 'unpaid', in any class."""
    return tuitions.filter(F.col("status") == "unpaid").groupBy("student_id").agg(F.count("*").alias("unpaid_count"))


def class_roster(t: Tables) -> DataFrame:
    """Enrolled STUDENT users of every class with their unpaid bills across all classes."""
    people = students(t).select(F.col("id").alias("student_id"), F.col("full_name").alias("name"), "email")
    rows = t.class_enrollments.select("class_id", "student_id").join(people, "student_id")
    rows = rows.join(unpaid_counts(t.tuitions), "student_id", "left")
    return rows.select(
        "class_id",
        F.col("student_id").alias("id"),
        "name",
        "email",
        F.coalesce(F.col("unpaid_count"), F.lit(0)).cast("bigint").alias("unpaid_count"),
    )


def class_roster_labels(t: Tables) -> DataFrame:
    """The class roster with a settled or 'N owed' payment label per student."""
    return class_roster(t).select("class_id", "id", "unpaid_count", settled_label("unpaid_count").alias("label"))


STUDENT_TUITION_STATEMENT_SQL = """
SELECT t.student_id, t.id, b.title,
       replace(format('{:,}', coalesce(trunc(b.amount)::BIGINT, 0)), ',', '.') || ' ₫' AS amount_label,
       CASE WHEN t.status = 'paid' THEN 'Đã Nộp' ELSE 'Chưa Nộp' END AS status_label,
       coalesce(strftime(timezone('Asia/Ho_Chi_Minh', t.paid_at), '%-d/%-m/%Y'), '-') AS paid_date_label,
       coalesce(strftime(timezone('Asia/Ho_Chi_Minh', b.created_at), '%-d/%-m/%Y'), '-') AS notice_date_label
FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id
"""
