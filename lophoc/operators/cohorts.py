"""How subjects do, and how long students stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lophoc.operators.billing import TOTAL, bill_counts
from lophoc.operators.grades import exam_links
from lophoc.operators.ordering import global_position
from lophoc.operators.receivables import utc_month
from lophoc.operators.spread import spread_join
from lophoc.sources.tables import Tables


def list_subjects(subjects: DataFrame) -> DataFrame:
    """All subjects with their position, oldest first (unknown dates last, ties by id)."""
    return global_position(subjects, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])


LIST_SUBJECTS_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, id)::BIGINT AS position FROM subjects
"""


def subject_report(t: Tables, subjects: DataFrame) -> DataFrame:
    """Per subject: classes, students, documents, money billed and collected, and the mean exam mark on a scale of ten.

    Classes and documents without a subject, or with an unknown one, share a row without id and name.  An exam counts
    once in each subject of its classes.
    """
    known = subjects.select(F.col("id").alias("subject_id"), "name")
    none = F.lit("")

    def by_subject(rows: DataFrame) -> DataFrame:
        found = spread_join(rows, known.select("subject_id", F.lit(True).alias("_known")), "subject_id", by="id", how="left")
        return found.withColumn("subject_id", F.when(F.col("_known"), F.col("subject_id")).otherwise(none)).drop("_known")

    classes = by_subject(t.classes.select("id", "subject_id")).withColumnRenamed("id", "class_id")
    students = spread_join(t.class_enrollments.select("student_id", "class_id"), classes, "class_id").select("subject_id", "student_id").distinct()
    batches = t.tuition_batches.select(F.col("id").alias("batch_id"), "class_id", "amount").join(classes, "class_id").join(bill_counts(t.tuitions), "batch_id")
    exams = exam_links(t.exams).join(classes, "class_id").select("exam_id", "subject_id").distinct()
    top = F.when(F.col("max_score") > 0, F.col("max_score")).otherwise(F.lit(10)).cast("double")
    exams = exams.join(t.exams.select(F.col("id").alias("exam_id"), top.alias("top")), "exam_id")
    marks = spread_join(t.exam_grades.filter("score IS NOT NULL").select("exam_id", "student_id", "score"), exams, "exam_id")

    parts = [
        classes.groupBy("subject_id").agg(F.count("*").alias("class_count")),
        students.groupBy("subject_id").agg(F.count("*").alias("student_count")),
        by_subject(t.materials.select("id", "subject_id")).groupBy("subject_id").agg(F.count("*").alias("document_count")),
        batches.groupBy("subject_id").agg(F.sum(F.col("amount") * F.col("bill_count")).alias("billed"), F.sum(F.col("amount") * F.col("paid_count")).alias("collected")),
        marks.groupBy("subject_id").agg(F.avg(F.col("score").cast("double") / F.col("top") * 10).alias("mean_mark")),
    ]
    rows = known.join(parts[0].select("subject_id").union(parts[2].select("subject_id")).distinct(), "subject_id", "full")
    for part in parts:
        rows = rows.join(part, "subject_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("class_count", "student_count", "document_count")]
    money = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("billed", "collected")]
    return rows.select(F.nullif("subject_id", none).alias("subject_id"), "name", *counts, *money, "mean_mark")


SUBJECT_REPORT_SQL = """
WITH c AS (SELECT c.id, s.id AS subject_id FROM classes c LEFT JOIN subjects s ON s.id = c.subject_id),
m AS (SELECT m.id, s.id AS subject_id FROM materials m LEFT JOIN subjects s ON s.id = m.subject_id),
all_rows AS (SELECT id, name FROM subjects UNION ALL SELECT NULL, NULL WHERE EXISTS (SELECT 1 FROM c WHERE subject_id IS NULL) OR EXISTS (SELECT 1 FROM m WHERE subject_id IS NULL)),
bills AS (SELECT c.subject_id, b.amount, t.status FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id JOIN c ON c.id = b.class_id),
sat AS (SELECT DISTINCT x.id, x.max_score, c.subject_id FROM (SELECT id, max_score, unnest(class_ids) AS class_id FROM exams) x JOIN c ON c.id = x.class_id)
SELECT a.id AS subject_id, a.name,
  (SELECT count(*) FROM c WHERE c.subject_id IS NOT DISTINCT FROM a.id)::BIGINT AS class_count,
  (SELECT count(DISTINCT e.student_id) FROM class_enrollments e JOIN c ON c.id = e.class_id WHERE c.subject_id IS NOT DISTINCT FROM a.id)::BIGINT AS student_count,
  (SELECT count(*) FROM m WHERE m.subject_id IS NOT DISTINCT FROM a.id)::BIGINT AS document_count,
  coalesce((SELECT sum(amount) FROM bills b WHERE b.subject_id IS NOT DISTINCT FROM a.id), 0)::DECIMAL(25,2) AS billed,
  coalesce((SELECT sum(amount) FROM bills b WHERE b.subject_id IS NOT DISTINCT FROM a.id AND status = 'paid'), 0)::DECIMAL(25,2) AS collected,
  (SELECT avg(g.score::DOUBLE / CASE WHEN s.max_score > 0 THEN s.max_score ELSE 10 END::DOUBLE * 10)
   FROM exam_grades g JOIN sat s ON s.id = g.exam_id WHERE s.subject_id IS NOT DISTINCT FROM a.id) AS mean_mark
FROM all_rows a
"""


def student_retention(t: Tables) -> DataFrame:
    """Per month in which students started and each later month: how many are active, and how many still come back.

    A student is active in the month of every batch that bills them, and belongs to the month of the first one.
    remaining_count counts those active in the month or any later one.
    """
    months = t.tuition_batches.filter("created_at IS NOT NULL").select(F.col("id").alias("batch_id"), utc_month("created_at").alias("month"))
    active = spread_join(t.tuitions.select("batch_id", "student_id"), months, "batch_id").select("student_id", "month").distinct()
    spans = active.groupBy("student_id").agg(F.min("month").alias("cohort_month"), F.max("month").alias("last_month"))
    counts = active.join(spans, "student_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active_count"), F.count_if(F.col("month") == F.col("last_month")).alias("leaving"))
    end = months.join(t.tuitions.select("batch_id").distinct(), "batch_id", "left_semi").agg(F.max("month")).scalar()
    cohorts = spans.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    calendar = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", end, F.expr("INTERVAL 1 MONTH"))))
    from_here = Window.partitionBy("cohort_month").orderBy(F.desc("month"))  # one row per month
    zero = F.lit(0)
    return calendar.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", F.coalesce("active_count", zero).cast("bigint").alias("active_count"),
        F.coalesce(F.sum("leaving").over(from_here), zero).cast("bigint").alias("remaining_count"),
    )


STUDENT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT t.student_id, date_trunc('month', b.created_at)::DATE AS month FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id WHERE b.created_at IS NOT NULL),
spans AS (SELECT student_id, min(month) AS cohort_month, max(month) AS last_month FROM active GROUP BY ALL),
calendar AS (
  SELECT cohort_month, count(*) AS cohort_size, unnest(generate_series(cohort_month::TIMESTAMP, (SELECT max(month) FROM active)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM spans GROUP BY cohort_month)
SELECT c.cohort_month, c.month, c.cohort_size::BIGINT AS cohort_size,
  (SELECT count(*) FROM active a JOIN spans s ON s.student_id = a.student_id WHERE s.cohort_month = c.cohort_month AND a.month = c.month)::BIGINT AS active_count,
  (SELECT count(*) FROM spans s WHERE s.cohort_month = c.cohort_month AND s.last_month >= c.month)::BIGINT AS remaining_count
FROM calendar c
"""
