"""Bringing all tables in line with the references that the school database declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, no_rejects
from lophoc.operators.spread import spread_join
from lophoc.session import new_output_dir
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

#: Tables in an order in which every row referred to is settled before the rows that name it.  Per reference: the
#: table named, and whether a broken one takes its row along ('remove') or becomes NULL ('clear').
RULES = {
    "classes": {"subject_id": ("subjects", "clear")},
    "class_groups": {"class_id": ("classes", "remove")},
    "student_groups": {"student_id": ("users", "remove"), "group_id": ("class_groups", "remove")},
    "class_enrollments": {"student_id": ("users", "remove"), "class_id": ("classes", "remove")},
    "tuition_payments": {"student_id": ("users", "remove"), "class_id": ("classes", "clear")},
    "tuition_batches": {"class_id": ("classes", "remove")},
    "tuitions": {"batch_id": ("tuition_batches", "remove"), "student_id": ("users", "remove")},
    "exam_grades": {"exam_id": ("exams", "remove"), "student_id": ("users", "remove")},
    "materials": {"class_id": ("classes", "clear"), "group_id": ("class_groups", "remove"), "subject_id": ("subjects", "clear"), "uploaded_by": ("users", "clear")},
}


def _unknown(rows: DataFrame, columns: dict[str, DataFrame]) -> DataFrame:
    """(reference, id): the distinct ids in each column that name no row of the given ids, read back from files.

    Files tell Spark how few they are, so that it can look them up without moving the rows.
    """
    parts = [
        rows.select(F.col(column).alias("id")).filter("id IS NOT NULL").distinct().join(ids.select("id"), "id", "left_anti").select(F.lit(column).alias("reference"), "id")
        for column, ids in columns.items()
    ]
    path = new_output_dir(rows.sparkSession, "unknown-references")
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    return rows.sparkSession.read.schema("reference string, id string").parquet(path)


def _marked(rows: DataFrame, columns: dict[str, DataFrame]) -> DataFrame:
    """Rows with `broken`, the sorted names of their references that are not NULL and name no row of the given ids."""
    unknown = _unknown(rows, columns)
    for column in columns:
        lost = unknown.filter(F.col("reference") == column).select(F.col("id").alias(column), F.lit(True).alias(f"_lost_{column}"))
        rows = spread_join(rows, lost, column, by="id", how="left")
    broken = [F.when(F.col(f"_lost_{c}"), F.lit(c)) for c in sorted(columns)]
    return rows.withColumn("broken", F.array_compact(F.array(*broken))).drop(*[f"_lost_{c}" for c in columns])


def _mended_exams(exams: DataFrame, classes: DataFrame) -> DataFrame:
    """Exams with `broken` and, as `kept`, their class lists without unknown ids, in order and with repeats."""
    links = exams.select(F.col("id").alias("exam_id"), F.posexplode("class_ids").alias("at", "id"))
    unknown = links.filter("id IS NOT NULL").join(classes.select("id"), "id", "left_anti")
    places = unknown.groupBy(F.col("exam_id").alias("id")).agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.transform("class_ids", lambda x, i: F.struct(i.alias("at"), x.alias("id"))), lambda s: ~F.array_contains("gone", s["at"]))
    marked = exams.join(places, "id", "left").withColumn("kept", F.when(F.col("gone").isNull(), F.col("class_ids")).otherwise(kept["id"]))
    return marked.withColumn("broken", F.when(F.col("gone").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.lit("class_ids"))))


def repair_references(t: Tables, subjects: DataFrame) -> ChangeResult:
    """Remove or clear whatever names a row that does not exist, or that this job removes.

    RULES says what a broken reference does.  Unknown ids leave the class lists of exams.  A document whose class is
    unknown, or whose group this job removes, stays without class and group.  Unaffected rows keep every value, and a
    second run finds nothing.

    The report has a row per affected row: table_name, id, action ('removed' or 'changed') and broken, the names of its
    broken columns.  Removed rows are kept, with all values, as the extra tables removed_<name>.
    """
    now = {**t.as_dict(), "subjects": subjects}
    new, removed_rows, report, shared = {}, {}, [], []

    def settle(name: str, marked: DataFrame, gone, **values) -> None:
        columns = [f.name for f in SCHEMAS[name].fields]
        marked = marked.withColumn("_gone", gone)
        shared.append(marked)
        now[name] = new[name] = marked.filter("NOT _gone").select(*[values.get(c, F.col(c)).alias(c) for c in columns])
        action = F.when(F.col("_gone"), F.lit("removed")).otherwise(F.lit("changed"))
        report.append(marked.filter(F.size("broken") > 0).select(F.lit(name).alias("table_name"), "id", action.alias("action"), "broken"))
        if any(effect == "remove" for _, effect in RULES.get(name, {}).values()):
            removed_rows[f"removed_{name}"] = marked.filter("_gone").select(*columns)

    settle("exams", _mended_exams(t.exams, t.classes), F.lit(False), class_ids=F.col("kept"))
    for name, rules in RULES.items():
        marked = _marked(now[name], {column: now[target] for column, (target, _) in rules.items()})
        bad = {column: F.array_contains("broken", column) for column in rules}
        gone = reduce(lambda a, b: a | b, [bad[c] for c, (_, effect) in rules.items() if effect == "remove"], F.lit(False))
        values = {c: F.when(~bad[c], F.col(c)) for c, (_, effect) in rules.items() if effect == "clear"}
        if name == "materials":
            removed_groups = removed_rows["removed_class_groups"].select(F.col("id").alias("group_id"), F.lit(True).alias("group_removed"))
            marked = spread_join(marked, removed_groups, "group_id", by="id", how="left")
            loose = bad["class_id"] | F.col("group_removed").isNotNull()
            gone = bad["group_id"] & ~loose
            values |= {c: F.when(~loose, F.col(c)) for c in ("class_id", "group_id")}
        settle(name, marked, gone, **values)
    return ChangeResult(tables=new, rejects=no_rejects(subjects.sparkSession), report=reduce(DataFrame.unionByName, report), extra=removed_rows, shared=shared)
