"""Exam and grade changes: merge typed grade entries, create, update and delete exams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, appended, as_of_lit, first_reason, rejected, with_rank
from lophoc.functions.ids import row_id
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

DEFAULT_MAX_SCORE = 10


def _cols(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]


def parse_score(text) -> F.Column:
    """Typed score text rounded half up to two decimals; NULL when it is not a number."""
    # Digits after the tenth decimal are cut, not rounded: only the third decides.
    digits = F.regexp_replace(F.trim(F.col(text) if isinstance(text, str) else text), r"(\.[0-9]{10})[0-9]+", "$1")
    return F.round(digits.try_cast("decimal(38,10)"), 2)


def merge_grades(t: Tables, entries: DataFrame, as_of) -> ChangeResult:
    """Merge typed entries (seq, exam_id, student_id, score, comment) into the grades.

    `score` is text as typed.  A NULL or blank score deletes the grade of
    (exam, student), comment included.  Any other score is rounded half up
    to two decimals; text that is not a number, or a value that does not
    fit decimal(5,2), is rejected and leaves the grade as it was.  Accepted
    entries set score and comment (an empty comment becomes NULL) and keep
    an existing grade's id.  The last entry of a (exam, student) wins.
    """
    e = entries.transform(lambda d: with_rank(d, ["exam_id", "student_id"], descending=True))
    blank = F.col("score").isNull() | (F.trim("score") == "")
    value = parse_score("score")
    checked = e.withColumn("_value", value).withColumn("reason", first_reason(
        ("superseded", F.col("_rank") > 1),
        ("score", ~blank & (F.col("_value").isNull() | (F.abs(F.col("_value")) >= 1000))),
    ))
    ok = checked.filter(F.col("reason").isNull()).select(
        "exam_id", "student_id",
        F.when(blank, F.lit("delete")).otherwise(F.lit("set")).alias("_op"),
        F.when(~blank, F.col("_value").cast("decimal(5,2)")).alias("_score"),
        F.nullif(F.col("comment"), F.lit("")).alias("_comment"),
    )
    grades = t.exam_grades.select(*_cols("exam_grades"))
    merged = grades.join(ok, ["exam_id", "student_id"], "full_outer")
    hit = F.col("_op") == "set"
    new = merged.filter(F.coalesce(F.col("_op"), F.lit("keep")) != "delete").select(
        F.coalesce(F.col("id"), row_id("exam_grade", "exam_id", "student_id")).alias("id"),
        "exam_id", "student_id",
        F.when(hit, F.col("_score")).otherwise(F.col("score")).alias("score"),
        F.when(hit, F.col("_comment")).otherwise(F.col("comment")).alias("comment"),
        F.when(hit, as_of_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return ChangeResult(tables={"exam_grades": new}, rejects=rejected(checked, F.col("reason")), report=ok, shared=[checked])


def _max_score_default(c):
    return F.coalesce(F.nullif(F.col(c), F.lit(0)), F.lit(DEFAULT_MAX_SCORE)).cast("decimal(5,2)")


def create_exams(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Add exams (seq, title, date, max_score, class_ids) with their class links.

    Rejected: an empty title or class list, or a list naming an unknown
    class.  Repeated class ids give one link; a NULL or zero maximum
    becomes 10.
    """
    listed = requests.select("seq", F.explode_outer(F.array_distinct("class_ids")).alias("class_id"))
    known = t.classes.select(F.col("id").alias("class_id"), F.lit(True).alias("_known"))
    status = listed.join(known, "class_id", "left").groupBy("seq").agg(
        F.count("class_id").alias("_n"), F.count_if(F.col("class_id").isNotNull() & F.col("_known").isNull()).alias("_unknown")
    )
    req = requests.join(status, "seq", "left").withColumn("reason", first_reason(
        ("title", F.col("title").isNull() | (F.col("title") == "")),
        ("class_ids", F.coalesce(F.col("_n"), F.lit(0)) == 0),
        ("class_ids", F.col("_unknown") > 0),
    ))
    ok = req.filter(F.col("reason").isNull()).withColumn("id", row_id("exam", "seq", F.lit(str(as_of))))
    new = ok.select(
        "id", "title", "date", _max_score_default("max_score").alias("max_score"),
        F.array_distinct("class_ids").alias("class_ids"), as_of_lit(as_of).alias("created_at"),
        as_of_lit(as_of).alias("updated_at"),
    )
    extra = [c for c in requests.columns if c not in ("title", "date", "max_score", "class_ids")]
    report = ok.select(*extra, "id", "title", "date", _max_score_default("max_score").alias("max_score"),
                       F.col("_n").cast("bigint").alias("class_count"))
    return ChangeResult(
        **appended(t, exams=new),
        rejects=rejected(req, F.col("reason")),
        report=report,
        shared=[req],
    )


def update_exams(t: Tables, updates: DataFrame, as_of) -> ChangeResult:
    """Overwrite exams (seq, id, title, date, max_score, class_ids).

    There is no default for the maximum.  A NULL class list keeps the
    links; any list, even an empty one, replaces them.  Grades are not
    touched.  The last update of an exam wins; unknown exams are rejected.
    """
    known = t.exams.select("id", F.lit(True).alias("_known"))
    checked = updates.join(known, "id", "left").transform(lambda d: with_rank(d, ["id"], descending=True)).withColumn(
        "reason", first_reason(
            ("not_found", F.col("_known").isNull()),
            ("superseded", F.col("_rank") > 1),
            ("title", F.col("title").isNull() | (F.col("title") == "")),
        )
    )
    ok = checked.filter(F.col("reason").isNull()).select(
        "id", F.lit(True).alias("_hit"), F.col("title").alias("_title"), F.col("date").alias("_date"),
        F.col("max_score").cast("decimal(5,2)").alias("_max"), F.col("class_ids").alias("_classes"),
    )
    joined = t.exams.select(*_cols("exams")).join(ok, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = joined.select(
        "id",
        F.when(hit, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_date")).otherwise(F.col("date")).alias("date"),
        F.when(hit, F.col("_max")).otherwise(F.col("max_score")).alias("max_score"),
        F.when(hit & F.col("_classes").isNotNull(), F.array_distinct("_classes")).otherwise(F.col("class_ids")).alias("class_ids"),
        "created_at",
        F.when(hit, as_of_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return ChangeResult(tables={"exams": new}, rejects=rejected(checked, F.col("reason")), report=ok.select("id"), shared=[checked])


def delete_exams(t: Tables, exam_ids: DataFrame) -> ChangeResult:
    """Remove exams with their grades (their class links live in the exam row)."""
    gone = exam_ids.select("exam_id").distinct()
    exams = t.exams.join(gone.withColumnRenamed("exam_id", "id"), "id", "left_anti")
    grades = t.exam_grades.join(gone, "exam_id", "left_anti")
    report = t.exam_grades.join(gone, "exam_id", "left_semi").groupBy("exam_id").agg(F.count("*").alias("grades_removed"))
    return ChangeResult(
        tables={"exams": exams, "exam_grades": grades},
        rejects=exam_ids.sparkSession.createDataFrame([], "seq bigint, reason string"),
        report=report,
    )
