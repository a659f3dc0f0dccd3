"""Exams and grades: gradebooks, transcripts, class exam lists and colour bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lophoc.functions.grades import grade_band, grade_ratio
from lophoc.operators.membership import class_membership
from lophoc.operators.spread import spread_join
from lophoc.sources.tables import Tables


def exam_links(exams: DataFrame) -> DataFrame:
    """Distinct (exam_id, class_id) links from each exam's class list; repeats count once."""
    return exams.select(F.col("id").alias("exam_id"), F.explode(F.array_distinct("class_ids")).alias("class_id")).filter(
        F.col("class_id").isNotNull()
    )


def exam_rosters(t: Tables) -> DataFrame:
    """(exam_id, student_id): STUDENT members of any class of the exam under the 'exam' rule."""
    members = class_membership(t, "exam")
    return spread_join(members, exam_links(t.exams), "class_id").select("exam_id", "student_id").distinct()


def exam_gradebook(t: Tables) -> DataFrame:
    """Every exam's roster with each student's grade, NULL when ungraded.

    Grades of students who are not on the roster are not shown; an exam
    with an empty or unknown class list has no rows.
    """
    names = t.users.select(F.col("id").alias("student_id"), "full_name")
    grades = t.exam_grades.select("exam_id", "student_id", F.col("id").alias("grade_id"), "score", "comment")
    return exam_rosters(t).join(grades, ["exam_id", "student_id"], "left").join(names, "student_id").select(
        "exam_id", "student_id", "full_name", "grade_id", "score", "comment"
    )


EXAM_GRADEBOOK_SQL = """
WITH members AS (
  SELECT student_id, class_id FROM class_enrollments
  UNION SELECT sg.student_id, g.class_id FROM student_groups sg JOIN class_groups g ON g.id = sg.group_id
  UNION SELECT student_id, class_id FROM tuition_payments WHERE status <> 'FAILED' AND class_id IS NOT NULL),
roster AS (
  SELECT DISTINCT e.id AS exam_id, u.id AS student_id, u.full_name
  FROM exams e JOIN members m ON list_contains(e.class_ids, m.class_id)
  JOIN users u ON u.id = m.student_id AND u.role = 'STUDENT')
SELECT r.exam_id, r.student_id, r.full_name, g.id AS grade_id, g.score, g.comment
FROM roster r LEFT JOIN exam_grades g ON g.exam_id = r.exam_id AND g.student_id = r.student_id
"""


def _exam_class_names(t: Tables) -> DataFrame:
    """(exam_id, class_name): names of the exam's existing classes, sorted, joined with ', '."""
    names = t.classes.select(F.col("id").alias("class_id"), F.col("name"))
    return exam_links(t.exams).join(names, "class_id").groupBy("exam_id").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("class_name")
    )


def student_transcript(t: Tables) -> DataFrame:
    """Each student's exams from enrolled classes, graded or not, with all sitting classes named.

    class_name lists the distinct existing classes of the exam, sorted by
    name in binary order; band is the colour band of the score.
    """
    enrolled = t.class_enrollments.select("student_id", "class_id")
    pairs = spread_join(enrolled, exam_links(t.exams), "class_id").select("exam_id", "student_id").distinct()
    exams = t.exams.select(F.col("id").alias("exam_id"), "title", F.col("date").alias("exam_date"), "max_score")
    grades = t.exam_grades.select(
        "exam_id", "student_id", F.col("id").alias("grade_id"), "score", "comment", F.col("updated_at").alias("graded_at")
    )
    named = exams.join(_exam_class_names(t), "exam_id", "left")
    rows = spread_join(pairs.join(grades, ["exam_id", "student_id"], "left"), named, "exam_id")
    return rows.select(
        "student_id", "exam_id", "title", "exam_date", "max_score", "grade_id", "score", "comment", "graded_at",
        "class_name", grade_band("score", "max_score").alias("band"),
    )


def class_exams(t: Tables) -> DataFrame:
    """Each existing class's exams with every existing class of each exam as [{id, name}] by id."""
    names = t.classes.select(F.col("id").alias("class_id"), F.col("name"))
    links = exam_links(t.exams).distinct().join(names, "class_id")
    lists = links.groupBy("exam_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("class_id").alias("id"), "name"))).alias("classes")
    )
    exams = t.exams.select(F.col("id").alias("exam_id"), "title", "date", "max_score", "created_at")
    return links.select("class_id", "exam_id").join(exams, "exam_id").join(lists, "exam_id").select(
        "class_id", F.col("exam_id").alias("id"), "title", "date", "max_score", "created_at", "classes"
    )


def grade_bands(t: Tables) -> DataFrame:
    """Every grade of an existing exam with its ratio to the maximum and its colour band."""
    exams = t.exams.select(F.col("id").alias("exam_id"), "max_score")
    return t.exam_grades.join(exams, "exam_id").select(
        "id", "exam_id", "score", "max_score",
        grade_ratio("score", "max_score").alias("ratio"),
        grade_band("score", "max_score").alias("band"),
    )


GRADE_BANDS_SQL = """
SELECT g.id, g.exam_id, g.score, e.max_score,
  CASE WHEN g.score IS NULL OR e.max_score IS NULL OR e.max_score = 0 THEN NULL
       ELSE g.score::DOUBLE / e.max_score::DOUBLE END AS ratio,
  CASE WHEN g.score IS NULL THEN 'none'
       WHEN e.max_score IS NULL OR e.max_score = 0 THEN CASE WHEN g.score > 0 THEN 'high' ELSE 'low' END
       WHEN g.score::DOUBLE / e.max_score::DOUBLE >= 0.8 THEN 'high'
       WHEN g.score::DOUBLE / e.max_score::DOUBLE >= 0.5 THEN 'mid' ELSE 'low' END AS band
FROM exam_grades g JOIN exams e ON e.id = g.exam_id
"""


STUDENT_TRANSCRIPT_SQL = """
WITH pairs AS (
  SELECT DISTINCT e.student_id, x.id AS exam_id FROM exams x JOIN class_enrollments e ON list_contains(x.class_ids, e.class_id))
SELECT p.student_id, p.exam_id, x.title, x.date AS exam_date, x.max_score, g.id AS grade_id, g.score, g.comment,
  g.updated_at AS graded_at,
  (SELECT array_to_string(list_sort(list(c.name)), ', ') FROM classes c WHERE list_contains(x.class_ids, c.id)) AS class_name,
  CASE WHEN g.score IS NULL THEN 'none'
       WHEN x.max_score IS NULL OR x.max_score = 0 THEN CASE WHEN g.score > 0 THEN 'high' ELSE 'low' END
       WHEN g.score::DOUBLE / x.max_score::DOUBLE >= 0.8 THEN 'high'
       WHEN g.score::DOUBLE / x.max_score::DOUBLE >= 0.5 THEN 'mid' ELSE 'low' END AS band
FROM pairs p JOIN exams x ON x.id = p.exam_id
LEFT JOIN exam_grades g ON g.exam_id = p.exam_id AND g.student_id = p.student_id
"""

CLASS_EXAMS_SQL = """
SELECT DISTINCT c.id AS class_id, x.id, x.title, x.date, x.max_score, x.created_at,
  (SELECT list_sort(list({'id': c2.id, 'name': c2.name})) FROM classes c2 WHERE list_contains(x.class_ids, c2.id)) AS classes
FROM exams x JOIN classes c ON list_contains(x.class_ids, c.id)
"""


def _marks_in_classes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Distinct (student_id, class_id) enrollments in existing classes, and the non-NULL scores of these students in
    the exams of the class, with the exam's max_score."""
    classes = t.classes.select(F.col("id").alias("class_id"))
    enrolled = spread_join(t.class_enrollments.select("student_id", "class_id").distinct(), classes, "class_id")
    exams = exam_links(t.exams).join(t.exams.select(F.col("id").alias("exam_id"), "max_score"), "exam_id")
    scores = spread_join(t.exam_grades.filter("score IS NOT NULL").select("exam_id", "student_id", "score"), exams, "exam_id")
    return enrolled, scores.join(enrolled, ["student_id", "class_id"], "left_semi")


def report_cards(t: Tables) -> DataFrame:
    """Per enrolled student and class: exams of the class, the student's marks and their average, the class average, and the rank.

    Marks are on a scale of ten, rounded to two decimals; an exam without a positive maximum has one of ten.  Ranks
    come from the number of students per distinct average, so a class of any size is ranked without sorting its
    students.  Students without a mark have no average and no rank.
    """
    mean = "decimal(12,2)"
    enrolled, scores = _marks_in_classes(t)
    top = F.when(F.col("max_score") > 0, F.col("max_score")).otherwise(F.lit(10).cast("decimal(5,2)"))
    marks = scores.select("student_id", "class_id", F.round(F.col("score") * 10 / top, 2).cast(mean).alias("mark"))
    own = marks.groupBy("student_id", "class_id").agg(F.count("*").alias("mark_count"), F.round(F.sum("mark") / F.count("*"), 2).cast(mean).alias("average"))

    levels = own.groupBy("class_id", "average").agg(F.count("*").alias("n"))
    in_class, above = Window.partitionBy("class_id"), Window.partitionBy("class_id").orderBy(F.desc("average")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "class_id", "average", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"),
        F.round(F.sum(F.col("average") * F.col("n")).over(in_class) / F.sum("n").over(in_class), 2).cast(mean).alias("class_average"),
    )
    ranked = spread_join(own.withColumn("level", F.struct("class_id", "average")), levels.select(F.struct("class_id", "average").alias("level"), "rank"), "level")
    per_class = t.classes.select(F.col("id").alias("class_id")).join(exam_links(t.exams).groupBy("class_id").agg(F.count("*").alias("exam_count")), "class_id", "left")
    per_class = per_class.join(levels.select("class_id", "class_average").distinct(), "class_id", "left")
    return spread_join(enrolled.join(ranked, ["student_id", "class_id"], "left"), per_class, "class_id").select(
        "student_id", "class_id", F.coalesce("exam_count", F.lit(0)).cast("bigint").alias("exam_count"), F.coalesce("mark_count", F.lit(0)).cast("bigint").alias("mark_count"),
        "average", "class_average", F.col("rank").cast("bigint").alias("rank"),
    )


_ENROLLED_SQL = "SELECT DISTINCT student_id, class_id FROM class_enrollments WHERE class_id IN (SELECT id FROM classes)"
_LINKS_SQL = "SELECT DISTINCT id AS exam_id, max_score, unnest(class_ids) AS class_id FROM exams"

# In whole hundredths, so that halves round up exactly.
REPORT_CARDS_SQL = f"""
WITH enrolled AS ({_ENROLLED_SQL}), links AS ({_LINKS_SQL}),
marks AS (
  SELECT e.student_id, e.class_id, (score * 100)::BIGINT AS s, (CASE WHEN max_score > 0 THEN max_score ELSE 10 END * 100)::BIGINT AS m
  FROM enrolled e LEFT JOIN links l ON l.class_id = e.class_id LEFT JOIN exam_grades g ON g.exam_id = l.exam_id AND g.student_id = e.student_id),
sums AS (SELECT student_id, class_id, count(s)::BIGINT AS n, sum((2000 * s + m) // (2 * m))::BIGINT AS total FROM marks GROUP BY ALL),
own AS (SELECT *, CASE WHEN n > 0 THEN (2 * total + n) // (2 * n) END AS average FROM sums),
classes_too AS (SELECT *, sum(average) OVER w AS class_total, count(average) OVER w AS class_n FROM own WINDOW w AS (PARTITION BY class_id))
SELECT student_id, class_id, (SELECT count(*) FROM links l WHERE l.class_id = o.class_id)::BIGINT AS exam_count, n AS mark_count,
  (average::DECIMAL(18,2) / 100)::DECIMAL(12,2) AS average,
  CASE WHEN class_n > 0 THEN (((2 * class_total + class_n) // (2 * class_n))::DECIMAL(18,2) / 100)::DECIMAL(12,2) END AS class_average,
  CASE WHEN average IS NOT NULL THEN rank() OVER (PARTITION BY class_id ORDER BY average DESC NULLS LAST) END::BIGINT AS rank
FROM classes_too o
"""


def exam_results(t: Tables) -> DataFrame:
    """Per exam and existing class that sat it: students, scores, mean, median, and scores per band.

    Scores of students outside the class do not count.  The bands are those of grade ratios: high from 0.8, mid from
    0.5.  Everything comes from the number of students per distinct score, so no class is gathered for its median.
    """
    enrolled, scores = _marks_in_classes(t)
    key = ["exam_id", "class_id"]
    counts = scores.groupBy(*key, "score", "max_score").agg(F.count("*").alias("n"))
    so_far, in_all = F.sum("n").over(Window.partitionBy(*key).orderBy("score")), F.sum("n").over(Window.partitionBy(*key))
    counts = counts.withColumn("so_far", so_far).withColumn("total", in_all)
    value = F.col("score").cast("double")
    ratio = F.when(F.coalesce(F.col("max_score"), F.lit(0)) == 0, F.when(value > 0, 1.0).otherwise(0.0)).otherwise(value / F.col("max_score").cast("double"))
    sheets = counts.groupBy(*key).agg(
        F.sum("n").alias("score_count"),
        (F.sum(F.col("score") * F.col("n")).cast("double") / F.sum("n")).alias("avg_score"),
        ((F.min(F.when(F.col("so_far") * 2 >= F.col("total"), value)) + F.min(F.when(F.col("so_far") * 2 > F.col("total"), value))) / 2).alias("median_score"),
        F.sum(F.when(ratio >= 0.8, F.col("n")).otherwise(0)).alias("high_count"),
        F.sum(F.when((ratio >= 0.5) & (ratio < 0.8), F.col("n")).otherwise(0)).alias("mid_count"),
        F.sum(F.when(ratio < 0.5, F.col("n")).otherwise(0)).alias("low_count"),
    )
    classes = t.classes.select(F.col("id").alias("class_id")).join(enrolled.groupBy("class_id").agg(F.count("*").alias("student_count")), "class_id", "left")
    rows = exam_links(t.exams).join(classes, "class_id").join(sheets, key, "left")
    counted = {name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("student_count", "score_count", "high_count", "mid_count", "low_count")}
    return rows.select(*key, counted["student_count"], counted["score_count"], "avg_score", "median_score", counted["high_count"], counted["mid_count"], counted["low_count"])


EXAM_RESULTS_SQL = f"""
WITH enrolled AS ({_ENROLLED_SQL}), links AS ({_LINKS_SQL}),
scores AS (
  SELECT l.exam_id, l.class_id, g.score, CASE WHEN coalesce(l.max_score, 0) = 0 THEN (g.score > 0)::INT ELSE g.score::DOUBLE / l.max_score::DOUBLE END AS r
  FROM links l JOIN exam_grades g ON g.exam_id = l.exam_id AND g.score IS NOT NULL JOIN enrolled e ON e.class_id = l.class_id AND e.student_id = g.student_id)
SELECT l.exam_id, l.class_id, (SELECT count(*) FROM enrolled e WHERE e.class_id = l.class_id)::BIGINT AS student_count, count(s.score)::BIGINT AS score_count,
  avg(s.score) AS avg_score, median(s.score::DOUBLE) AS median_score, count(*) FILTER (r >= 0.8)::BIGINT AS high_count,
  count(*) FILTER (r >= 0.5 AND r < 0.8)::BIGINT AS mid_count, count(*) FILTER (r < 0.5)::BIGINT AS low_count
FROM links l JOIN classes c ON c.id = l.class_id LEFT JOIN scores s ON s.exam_id = l.exam_id AND s.class_id = l.class_id GROUP BY ALL
"""
