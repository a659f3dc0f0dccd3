"""Merging student accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, no_rejects
from lophoc.operators.spread import spread_join
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

#: Per table, the column that with the student must stay unique, and a condition on the rows to prefer where several meet.
PAIRED = {
    "class_enrollments": ("class_id", "true"),
    "student_groups": ("group_id", "true"),
    "tuitions": ("batch_id", "status = 'paid'"),
    "exam_grades": ("exam_id", "score IS NOT NULL"),
}


def same_person(users: DataFrame) -> DataFrame:
    """(account, kept_id) of every student account whose e-mail another one shares, but for case.

    The account created first is kept, and is listed with itself.  Accounts without a creation time come last; ties go
    to the smallest id.
    """
    pupils = users.filter("role = 'STUDENT'").select(F.col("id").alias("account"), F.lower("email").alias("email"), F.struct(F.col("created_at").isNull(), "created_at", "id").alias("age"))
    shared = pupils.groupBy("email").agg(F.min("age").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return spread_join(pupils, shared, "email", by="account").select("account", F.col("first.id").alias("kept_id"))


def _one_per_pair(rows: DataFrame, other: str, better: str) -> DataFrame:
    """Mark with `stays` one row per kept account and `other`: one that is `better`, then the account's own, then the smallest id."""
    best = Window.partitionBy("kept_id", other).orderBy(F.expr(better).desc(), F.col("student_id") != F.col("kept_id"), "id")
    firsts = rows.withColumn("nth", F.row_number().over(best)).filter("nth = 1").select("id", F.lit(True).alias("stays"))
    return rows.join(firsts, "id", "left").withColumn("stays", F.col("stays").isNotNull())


def merge_duplicate_accounts(t: Tables) -> ChangeResult:
    """Make one account of all student accounts whose e-mails are equal but for case.

    Whatever names a removed account then names the kept one.  Where the person thereby has several enrollments in a
    class, links to a group, bills of a batch or grades of an exam, one row stays; ledger rows all stay.  Rows of
    other people are passed through unchanged, and a second run changes nothing.

    The report has a row per affected account or record: table_name, id, kept_id and action, 'removed' or, for a row
    that now names the kept account, 'moved'.
    """
    people = same_person(t.users)
    removed = people.filter("account <> kept_id")
    tables = {"users": t.users.join(removed.select(F.col("account").alias("id")), "id", "left_anti")}
    report = [removed.select(F.lit("users").alias("table_name"), F.col("account").alias("id"), "kept_id", F.lit("removed").alias("action"))]
    shared = [people]
    owners = {**dict.fromkeys(PAIRED, "student_id"), "tuition_payments": "student_id", "materials": "uploaded_by"}
    for name, owner in owners.items():
        table, columns = getattr(t, name), [f.name for f in SCHEMAS[name].fields]
        accounts = people.withColumnRenamed("account", owner)
        touched = table.join(accounts, owner)
        touched = _one_per_pair(touched, *PAIRED[name]) if name in PAIRED else touched.withColumn("stays", F.lit(True))
        shared.append(touched)
        moved = touched.filter("stays").select(*[F.col("kept_id").alias(c) if c == owner else F.col(c) for c in columns])
        tables[name] = table.join(accounts, owner, "left_anti").select(*columns).unionByName(moved)
        action = F.when(~F.col("stays"), F.lit("removed")).when(F.col(owner) != F.col("kept_id"), F.lit("moved"))
        report.append(touched.select(F.lit(name).alias("table_name"), "id", "kept_id", action.alias("action")).filter("action IS NOT NULL"))
    return ChangeResult(tables=tables, rejects=no_rejects(t.users.sparkSession), report=reduce(DataFrame.unionByName, report), shared=shared)


def _merged_sql(name: str, other: str, worth: str) -> str:
    return f"""
SELECT '{name}', id, kept_id, CASE WHEN nth > 1 THEN 'removed' ELSE 'moved' END FROM (
  SELECT x.id, p.kept_id, x.student_id, row_number() OVER (PARTITION BY p.kept_id, x.{other} ORDER BY {worth}, x.student_id <> p.kept_id, x.id) AS nth
  FROM {name} x JOIN people p ON p.id = x.student_id) WHERE nth > 1 OR student_id <> kept_id"""


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH people AS (
  SELECT * FROM (
    SELECT id, first_value(id) OVER (PARTITION BY lower(email) ORDER BY created_at NULLS LAST, id) AS kept_id, count(*) OVER (PARTITION BY lower(email)) AS n
    FROM users WHERE role = 'STUDENT') WHERE n > 1)
SELECT 'users' AS table_name, id, kept_id, 'removed' AS action FROM people WHERE id <> kept_id
UNION ALL {_merged_sql('class_enrollments', 'class_id', '1')}
UNION ALL {_merged_sql('student_groups', 'group_id', '1')}
UNION ALL {_merged_sql('tuitions', 'batch_id', "x.status <> 'paid'")}
UNION ALL {_merged_sql('exam_grades', 'exam_id', 'x.score IS NULL')}
UNION ALL SELECT 'tuition_payments', x.id, kept_id, 'moved' FROM tuition_payments x JOIN people p ON p.id = x.student_id WHERE p.id <> kept_id
UNION ALL SELECT 'materials', x.id, kept_id, 'moved' FROM materials x JOIN people p ON p.id = x.uploaded_by WHERE p.id <> kept_id
"""
