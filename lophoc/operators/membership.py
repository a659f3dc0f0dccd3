"""Who is in which class.

The school's screens use five different rules for "student S is in class C".
They are built from four sources of (student_id, class_id) pairs:

    E  class_enrollments
    G  student_groups joined to the group's class
    B  tuitions joined to the class of the bill's existing batch
    L  tuition_payments (the older per-class ledger)

    enrolled = E            grouped = G            any = E ∪ G ∪ B
    exam     = E ∪ G ∪ (L where status is not 'FAILED'), STUDENT users only
    backfill = G ∪ L of any status

Each relation is deduplicated on (student_id, class_id); the shuffle is on
both columns, so a class holding a large share of all members does not land
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.sources.tables import Tables

MODES = ("enrolled", "grouped", "any", "exam", "backfill")
PAIR = ("student_id", "class_id")


def enrolled_pairs(t: Tables) -> DataFrame:
    return t.class_enrollments.select(*PAIR)


def grouped_pairs(t: Tables) -> DataFrame:
    groups = t.class_groups.select(F.col("id").alias("group_id"), "class_id")
    return t.student_groups.select("student_id", "group_id").join(groups, "group_id").select(*PAIR)


def billed_pairs(t: Tables) -> DataFrame:
    batches = t.tuition_batches.select(F.col("id").alias("batch_id"), "class_id")
    return t.tuitions.select("student_id", "batch_id").join(batches, "batch_id").select(*PAIR)


def ledger_pairs(t: Tables, skip_failed: bool = False) -> DataFrame:
    ledger = t.tuition_payments
    if skip_failed:
        ledger = ledger.filter(F.col("status") != "FAILED")
    return ledger.select(*PAIR)


def students(t: Tables) -> DataFrame:
    """Users whose role is exactly 'STUDENT'."""
    return t.users.filter(F.col("role") == "STUDENT")


def class_membership(t: Tables, mode: str) -> DataFrame:
    """Distinct (student_id, class_id) pairs under one rule; NULL classes dropped.

    A class_id that names no class row is kept: the rules are about links,
    and reports decide whether they need the class to exist.
    """
    if mode == "enrolled":
        parts = [enrolled_pairs(t)]
    elif mode == "grouped":
        parts = [grouped_pairs(t)]
    elif mode == "any":
        parts = [enrolled_pairs(t), grouped_pairs(t), billed_pairs(t)]
    elif mode == "exam":
        parts = [enrolled_pairs(t), grouped_pairs(t), ledger_pairs(t, skip_failed=True)]
    elif mode == "backfill":
        parts = [grouped_pairs(t), ledger_pairs(t)]
    else:
        raise ValueError(f"unknown membership mode {mode!r}; expected one of {MODES}")
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    pairs = pairs.filter(F.col("class_id").isNotNull() & F.col("student_id").isNotNull()).distinct()
    if mode == "exam":
        pairs = pairs.join(students(t).select(F.col("id").alias("student_id")), "student_id", "left_semi")
    return pairs


def class_membership_all(t: Tables) -> DataFrame:
    """(mode, student_id, class_id) for all five rules at once.

    Each source is scanned once and every pair is tagged with the rules it
    belongs to; one deduplication covers all rules, and one left join with
    the STUDENT users applies the student-only restriction of 'exam'.
    """
    tag = F.array(*[F.lit(m) for m in ("enrolled", "any", "exam")])
    parts = [
        enrolled_pairs(t).withColumn("modes", tag),
        grouped_pairs(t).withColumn("modes", F.array(*[F.lit(m) for m in ("grouped", "any", "exam", "backfill")])),
        billed_pairs(t).withColumn("modes", F.array(F.lit("any"))),
        t.tuition_payments.select(
            *PAIR,
            F.when(F.col("status") != "FAILED", F.array(F.lit("exam"), F.lit("backfill")))
            .otherwise(F.array(F.lit("backfill"))).alias("modes"),
        ),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    pairs = tagged.filter(F.col("class_id").isNotNull() & F.col("student_id").isNotNull()).select(
        F.explode("modes").alias("mode"), *PAIR
    ).distinct()
    flags = students(t).select(F.col("id").alias("student_id"), F.lit(True).alias("_student")).distinct()
    return pairs.join(flags, "student_id", "left").filter(
        (F.col("mode") != "exam") | F.col("_student").isNotNull()
    ).select("mode", *PAIR)


def enrollment_diff(t: Tables, desired: DataFrame) -> DataFrame:
    """Enrollments to add and to remove when students' class lists are replaced.

    `desired` has (student_id, class_id) rows, one per wanted class, for the
    students whose lists are replaced; `listed` students with an empty list
    may be given as rows with a NULL class_id.  Only those students appear.
    """
    # Spark may take the parts of a union for aligned by student, and fails once a broadcast join changes one of them.
    desired = desired.select(*PAIR).repartition(*PAIR)
    listed = desired.select("student_id").distinct()
    want = desired.filter(F.col("class_id").isNotNull()).distinct().withColumn("_wanted", F.lit(True))
    have = enrolled_pairs(t).join(listed, "student_id", "left_semi").distinct().withColumn("_enrolled", F.lit(True))
    both = want.join(have, list(PAIR), "full_outer").filter(F.col("_wanted").isNull() | F.col("_enrolled").isNull())
    return both.select(*PAIR, F.when(F.col("_wanted").isNotNull(), F.lit("add")).otherwise(F.lit("remove")).alias("action"))


def enrollable_students(t: Tables, class_ids: list[str]) -> DataFrame:
    """For each given class, the STUDENT users not enrolled in it.

    `class_ids` is the picker's short list of classes.  Each student row is
    expanded to the listed classes in place (no join), then existing
    enrollments are removed with an anti join on (id, class_id).  The
    output is inherently list length x students, so the list must stay short.
    """
    ids = sorted(set(class_ids))
    if not ids:
        raise ValueError("enrollable_students needs at least one class id")
    people = students(t).select(F.col("id"), F.col("full_name").alias("name"), "email")
    offers = people.withColumn("class_id", F.explode(F.array(*[F.lit(c) for c in ids])))
    enrolled = t.class_enrollments.select(F.col("student_id").alias("id"), "class_id")
    return offers.join(enrolled, ["id", "class_id"], "left_anti").select("class_id", "id", "name", "email")


def exclusive_students(t: Tables, class_ids: DataFrame) -> DataFrame:
    """Students enrolled in some of the given classes and in no other class."""
    chosen = class_ids.select("class_id").distinct().withColumn("chosen", F.lit(True))
    flagged = t.class_enrollments.select(*PAIR).join(chosen, "class_id", "left")
    per_student = flagged.groupBy("student_id").agg(
        F.count_if(F.col("chosen").isNotNull()).alias("inside"),
        F.count_if(F.col("chosen").isNull()).alias("outside"),
    )
    return per_student.filter((F.col("inside") > 0) & (F.col("outside") == 0)).select("student_id")


def class_members(t: Tables) -> DataFrame:
    """Each existing class with its distinct 'any' members that exist as users.

    members is sorted by id.  This report materialises one list per class;
    for a class that holds a large share of all students the list is large,
    so dashboards that only need counts should use `class_member_counts`.
    """
    users = t.users.select(F.col("id").alias("student_id"), "full_name")
    pairs = class_membership(t, "any").join(users, "student_id")
    pairs = pairs.join(t.classes.select(F.col("id").alias("class_id")), "class_id", "left_semi")
    return pairs.groupBy("class_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("student_id").alias("id"), "full_name"))).alias("members"),
    ).select("class_id", F.size("members").cast("bigint").alias("member_count"), "members")


def class_member_counts(t: Tables) -> DataFrame:
    """(class_id, member_count): distinct 'any' members that exist as users, per existing class."""
    users = t.users.select(F.col("id").alias("student_id"))
    pairs = class_membership(t, "any").join(users, "student_id", "left_semi")
    counts = pairs.groupBy("class_id").agg(F.count("*").alias("member_count"))
    return counts.join(t.classes.select(F.col("id").alias("class_id")), "class_id", "left_semi")


def approx_class_student_counts(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students per class under 'any' membership (HyperLogLog++).

    The three sources are unioned without deduplication and sketched per
    class with partial aggregation, so a very large class costs one small
    sketch per map task rather than a shuffle of all its pairs.
    """
    pairs = enrolled_pairs(t).unionByName(grouped_pairs(t)).unionByName(billed_pairs(t))
    pairs = pairs.filter(F.col("class_id").isNotNull())
    return pairs.groupBy("class_id").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students")
    )


CLASS_MEMBERSHIP_SQL = """
WITH e AS (SELECT student_id, class_id FROM class_enrollments),
g AS (SELECT sg.student_id, cg.class_id FROM student_groups sg JOIN class_groups cg ON cg.id = sg.group_id),
b AS (SELECT t.student_id, tb.class_id FROM tuitions t JOIN tuition_batches tb ON tb.id = t.batch_id),
l AS (SELECT student_id, class_id, status FROM tuition_payments)
SELECT DISTINCT * FROM (
  SELECT 'enrolled' AS mode, student_id, class_id FROM e
  UNION ALL SELECT 'grouped', student_id, class_id FROM g
  UNION ALL SELECT 'any', student_id, class_id FROM (SELECT * FROM e UNION SELECT * FROM g UNION SELECT * FROM b)
  UNION ALL SELECT 'exam', student_id, class_id FROM (
     SELECT * FROM e UNION SELECT * FROM g UNION SELECT student_id, class_id FROM l WHERE status <> 'FAILED') x
     WHERE student_id IN (SELECT id FROM users WHERE role = 'STUDENT')
  UNION ALL SELECT 'backfill', student_id, class_id FROM (SELECT * FROM g UNION SELECT student_id, class_id FROM l)
) WHERE class_id IS NOT NULL AND student_id IS NOT NULL
"""

CLASS_MEMBERS_SQL = """
WITH pairs AS (
  SELECT student_id, class_id FROM class_enrollments
  UNION SELECT sg.student_id, g.class_id FROM student_groups sg JOIN class_groups g ON g.id = sg.group_id
  UNION SELECT t.student_id, b.class_id FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id),
m AS (SELECT DISTINCT p.class_id, u.id, u.full_name FROM pairs p JOIN users u ON u.id = p.student_id
      WHERE p.class_id IN (SELECT id FROM classes))
SELECT class_id, count(*)::BIGINT AS member_count, list_sort(list({'id': id, 'full_name': full_name})) AS members
FROM m GROUP BY class_id
"""

CLASS_MEMBER_COUNTS_SQL = """
WITH pairs AS (
  SELECT student_id, class_id FROM class_enrollments
  UNION SELECT sg.student_id, g.class_id FROM student_groups sg JOIN class_groups g ON g.id = sg.group_id
  UNION SELECT t.student_id, b.class_id FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id)
SELECT class_id, count(DISTINCT student_id)::BIGINT AS member_count FROM pairs
WHERE class_id IN (SELECT id FROM classes) AND student_id IN (SELECT id FROM users)
GROUP BY class_id
"""
