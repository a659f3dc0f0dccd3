"""Handing out data: a student's own records, and copies for outside analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables, table_path


def student_records(t: Tables) -> DataFrame:
    """One nested record per student with every row that names the student, in lists sorted by id.

    Lists are empty and never NULL where there is nothing; names and titles are NULL where a row names something that
    does not exist.
    """
    def named(rows: DataFrame, table: DataFrame, key: str, **columns: str) -> DataFrame:
        return rows.join(table.select(F.col("id").alias(key), *[F.col(old).alias(new) for new, old in columns.items()]), key, "left")

    lists = {
        "enrollments": (named(t.class_enrollments, t.classes, "class_id", class_name="name"), "id class_id class_name enrolled_at"),
        "groups": (named(t.student_groups, t.class_groups, "group_id", group_name="name"), "id group_id group_name joined_at"),
        "bills": (named(t.tuitions, t.tuition_batches, "batch_id", title="title", amount="amount"), "id batch_id title amount status paid_at"),
        "payments": (t.tuition_payments, "id class_id amount payment_date status payment_method notes"),
        "grades": (named(t.exam_grades, t.exams, "exam_id", title="title"), "id exam_id title score comment updated_at"),
    }
    out = t.users.filter("role = 'STUDENT'").select(F.col("id").alias("student_id"), "email", "full_name", "phone", "created_at")
    for name, (rows, columns) in lists.items():
        own = rows.groupBy("student_id").agg(F.array_sort(F.collect_list(F.struct(*columns.split()))).alias(name))
        out = out.join(own, "student_id", "left").withColumn(name, F.coalesce(name, F.array().cast(own.schema[name].dataType)))
    return out


#: Columns that name a person, and columns with names, contact data or remarks.
PERSON = {"users": "id", **dict.fromkeys(("student_groups", "class_enrollments", "tuition_payments", "tuitions", "exam_grades"), "student_id"), "materials": "uploaded_by"}
PERSONAL = {"users": ("email", "full_name", "phone"), "tuition_payments": ("notes",), "exam_grades": ("comment",)}


def pseudonymised(t: Tables, secret: str) -> dict[str, DataFrame]:
    """All tables without personal columns, and with a keyed digest in place of every user id."""
    out = {}
    for name, table in t.as_dict().items():
        table = table.select(*[f.name for f in SCHEMAS[name].fields if f.name not in PERSONAL.get(name, ())])
        if name in PERSON:
            table = table.withColumn(PERSON[name], F.sha2(F.concat(F.lit(secret), PERSON[name]), 256))
        out[name] = table
    return out


def write_pseudonymised(t: Tables, subjects: DataFrame, secret: str, out_dir: str) -> DataFrame:
    """Write the copy of every table under `out_dir`; returns (table_name, id, person_key) of each row that can name a person."""
    copies = {**pseudonymised(t, secret), "subjects": subjects}
    for name, table in copies.items():
        table.write.mode("errorifexists").parquet(table_path(out_dir, name))
    spark = subjects.sparkSession
    keys = [spark.read.schema(copies[name].schema).parquet(table_path(out_dir, name)).select(F.lit(name).alias("table_name"), "id", F.col(person).alias("person_key")) for name, person in PERSON.items()]
    return reduce(DataFrame.unionByName, keys)
