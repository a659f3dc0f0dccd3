"""Accounts: profiles, the admin's student directory, search and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lophoc.functions.nesting import nest
from lophoc.operators.billing import unpaid_counts
from lophoc.operators.membership import students
from lophoc.operators.ordering import global_position
from lophoc.sources.tables import Tables

DEFAULT_PAGE, DEFAULT_LIMIT = 1, 20


def user_profiles(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Profile fields of every account (or of the ids given), exactly as stored; no credential."""
    users = t.users
    if ids is not None:
        users = users.join(ids.select("id"), "id", "left_semi")
    return users.select("id", "email", "full_name", "phone", "role", "created_at")


USER_PROFILES_SQL = "SELECT id, email, full_name, phone, role, created_at FROM users"


def student_directory(t: Tables) -> DataFrame:
    """Every STUDENT user with enrolled classes as [{id, name}] sorted by id, and unpaid bills."""
    classes = t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    enrolled = (
        t.class_enrollments.select("student_id", "class_id").distinct().join(classes, "class_id")
        .select("student_id", F.col("class_id").alias("id"), F.col("class_name").alias("name"))
    )
    lists = enrolled.groupBy("student_id").agg(nest("id", "name").alias("classes"))
    people = students(t).select(F.col("id").alias("student_id"), F.col("full_name").alias("name"), "email")
    rows = people.join(lists, "student_id", "left").join(unpaid_counts(t.tuitions), "student_id", "left")
    return rows.select(
        F.col("student_id").alias("id"),
        "name",
        "email",
        F.coalesce(F.col("classes"), F.array().cast("array<struct<id:string,name:string>>")).alias("classes"),
        F.coalesce(F.col("unpaid_count"), F.lit(0)).cast("bigint").alias("unpaid_count"),
    )


def search_students(t: Tables, term: str, class_ids: DataFrame | None = None) -> DataFrame:
    """STUDENT users enrolled in one of `class_ids` (a class_id column; all classes when None)
    whose name contains `term`.

    Both sides are lower-cased with Unicode rules; accents and Unicode
    normal form matter, and white space is not trimmed.
    """
    people = students(t).filter(F.lower("full_name").contains(F.lower(F.lit(term))))
    people = people.select(F.col("id").alias("student_id"), F.col("full_name").alias("name"))
    enrolled = t.class_enrollments.select("class_id", "student_id")
    if class_ids is not None:
        enrolled = enrolled.join(class_ids.select("class_id").distinct(), "class_id", "left_semi")
    return enrolled.join(people, "student_id").select("class_id", F.col("student_id").alias("id"), "name").distinct()


def _page_args(page, limit) -> tuple[int, int]:
    def as_positive(v, default):
        try:
            v = int(v)
        except (TypeError, ValueError):
            return default
        return v if v > 0 else default

    return as_positive(page, DEFAULT_PAGE), as_positive(limit, DEFAULT_LIMIT)


def students_page(t: Tables, page=DEFAULT_PAGE, limit=DEFAULT_LIMIT) -> DataFrame:
    """One page of students, newest account first (NULL first, ties by id), with paging totals.

    Counting the accounts of each day tells on which days the page lies, so
    only these days' accounts are put in order, over many tasks.  The last
    page costs as much as the first.
    """
    page, limit = _page_args(page, limit)
    first, last = (page - 1) * limit + 1, page * limit
    people = students(t).select("id", "email", "full_name", "phone", "created_at")
    day = F.floor(F.unix_seconds("created_at") / 86400)
    newer = Window.orderBy(F.col("day").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = people.groupBy(day.alias("day")).agg(F.count("*").alias("n"))  # one row per day
    days = days.withColumn("before", F.coalesce(F.sum("n").over(newer), F.lit(0)))
    days = days.filter((F.col("before") < last) & (F.col("before") + F.col("n") >= first))
    there = people.join(days, day.eqNullSafe(days["day"]), "left_semi")
    numbered = global_position(there, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    numbered = numbered.withColumn("position", F.col("position") + days.select(F.min("before")).scalar())
    total = people.select(F.count("*")).scalar().cast("bigint")
    return numbered.filter(F.col("position").between(first, last)).select(
        "id", "email", "full_name", "phone", "created_at", "position",
        total.alias("total_items"),
        F.ceil(total / F.lit(limit)).cast("bigint").alias("total_pages"),
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("page_size"),
    )


def students_page_sql(page: int, limit: int) -> str:
    return f"""
SELECT id, email, full_name, phone, created_at, position,
       (SELECT count(*) FROM users WHERE role = 'STUDENT')::BIGINT AS total_items,
       ceil((SELECT count(*) FROM users WHERE role = 'STUDENT') / {limit})::BIGINT AS total_pages,
       {page}::INTEGER AS page, {limit}::INTEGER AS page_size
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id)::BIGINT AS position
      FROM users WHERE role = 'STUDENT')
WHERE position > {(page - 1) * limit} AND position <= {page * limit}
"""


def search_directory(directory: DataFrame, term: str = "", klass: str = "ALL") -> DataFrame:
    """Rows of `student_directory` whose name contains `term` (lower-cased, Unicode rules)
    and whose nested class list holds `klass`, unless it is 'ALL'."""
    cond = F.lower("name").contains(F.lower(F.lit(term))) if term else F.lit(True)
    if klass != "ALL":
        cond = cond & F.exists("classes", lambda c: c["id"] == F.lit(klass))
    return directory.filter(F.coalesce(cond, F.lit(False)))
