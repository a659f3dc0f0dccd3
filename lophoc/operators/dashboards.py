"""School and student dashboards: counts and money totals.

Money sums keep their decimals and are truncated toward zero to whole đồng
only after summing, as the dashboards display them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.functions.formatting import format_vnd, name_initial
from lophoc.operators.membership import class_membership, students
from lophoc.sources.tables import Tables


def _whole(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def admin_dashboard(t: Tables) -> DataFrame:
    """One row: students, classes, documents, and money billed as 'paid' and as 'unpaid'.

    Each figure is its own global aggregate (partial per task, one final
    row), combined as scalar subqueries; 'partial' bills are in neither sum.
    """
    bills = t.tuitions.select("batch_id", "status").join(
        t.tuition_batches.select(F.col("id").alias("batch_id"), "amount"), "batch_id"
    )
    money = bills.agg(
        F.sum(F.when(F.col("status") == "paid", F.col("amount"))).alias("paid"),
        F.sum(F.when(F.col("status") == "unpaid", F.col("amount"))).alias("unpaid"),
    )
    return money.select(
        t.users.select(F.count_if(F.col("role") == "STUDENT")).scalar().cast("bigint").alias("total_students"),
        t.classes.select(F.count("*")).scalar().cast("bigint").alias("total_classes"),
        t.materials.select(F.count("*")).scalar().cast("bigint").alias("total_materials"),
        _whole(F.col("paid")).alias("total_paid"),
        _whole(F.col("unpaid")).alias("total_unpaid"),
    )


ADMIN_DASHBOARD_SQL = """
SELECT (SELECT count(*) FROM users WHERE role = 'STUDENT')::BIGINT AS total_students,
       (SELECT count(*) FROM classes)::BIGINT AS total_classes,
       (SELECT count(*) FROM materials)::BIGINT AS total_materials,
       trunc(coalesce((SELECT sum(b.amount) FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id WHERE t.status = 'paid'), 0))::BIGINT AS total_paid,
       trunc(coalesce((SELECT sum(b.amount) FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id WHERE t.status = 'unpaid'), 0))::BIGINT AS total_unpaid
"""


def student_summary(t: Tables) -> DataFrame:
    """Per STUDENT user: classes in the broadest sense, total billed and total owed.

    total_classes counts distinct class ids linked by an enrollment, a group
    link or a bill, whether or not the class row exists.  unpaid_tuition
    sums bills with status 'unpaid' or 'partial'.
    """
    classes = class_membership(t, "any").groupBy("student_id").agg(F.count("*").alias("n_classes"))
    bills = t.tuitions.select("student_id", "batch_id", "status").join(
        t.tuition_batches.select(F.col("id").alias("batch_id"), "amount"), "batch_id"
    )
    money = bills.groupBy("student_id").agg(
        F.sum("amount").alias("fee"),
        F.sum(F.when(F.col("status").isin("unpaid", "partial"), F.col("amount"))).alias("owed"),
    )
    people = students(t).select(F.col("id").alias("student_id"))
    rows = people.join(classes, "student_id", "left").join(money, "student_id", "left")
    return rows.select(
        "student_id",
        _whole(F.col("n_classes")).alias("total_classes"),
        _whole(F.col("fee")).alias("total_fee"),
        _whole(F.col("owed")).alias("unpaid_tuition"),
    )


_ANY_PAIRS_SQL = """
  (SELECT student_id, class_id FROM class_enrollments
   UNION SELECT sg.student_id, g.class_id FROM student_groups sg JOIN class_groups g ON g.id = sg.group_id
   UNION SELECT t.student_id, b.class_id FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id)
"""

STUDENT_SUMMARY_SQL = f"""
SELECT u.id AS student_id,
  (SELECT count(DISTINCT p.class_id) FROM {_ANY_PAIRS_SQL} p WHERE p.student_id = u.id AND p.class_id IS NOT NULL)::BIGINT AS total_classes,
  trunc(coalesce((SELECT sum(b.amount) FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id WHERE t.student_id = u.id), 0))::BIGINT AS total_fee,
  trunc(coalesce((SELECT sum(b.amount) FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id
                  WHERE t.student_id = u.id AND t.status IN ('unpaid', 'partial')), 0))::BIGINT AS unpaid_tuition
FROM users u WHERE u.role = 'STUDENT'
"""


def student_dashboard(t: Tables) -> DataFrame:
    """The student dashboard header: avatar initial, class count and money with labels."""
    summary = student_summary(t)
    names = students(t).select(F.col("id").alias("student_id"), "full_name")
    return summary.join(names, "student_id").select(
        "student_id",
        name_initial("full_name").alias("initial"),
        "total_classes",
        "total_fee",
        "unpaid_tuition",
        format_vnd("total_fee").alias("total_fee_label"),
        format_vnd("unpaid_tuition").alias("unpaid_label"),
    )


STUDENT_DASHBOARD_SQL = f"""
SELECT s.student_id,
       coalesce(nullif(upper(substr(u.full_name, 1, 1)), ''), 'U') AS initial,
       s.total_classes, s.total_fee, s.unpaid_tuition,
       replace(format('{{:,}}', s.total_fee), ',', '.') || ' ₫' AS total_fee_label,
       replace(format('{{:,}}', s.unpaid_tuition), ',', '.') || ' ₫' AS unpaid_label
FROM ({STUDENT_SUMMARY_SQL}) s JOIN users u ON u.id = s.student_id
"""
