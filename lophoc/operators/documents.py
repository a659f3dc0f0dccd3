"""Teaching documents: catalogue, who may read what, search filters and file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.functions.ids import stored_name
from lophoc.functions.rules import extension_accepted, file_extension
from lophoc.operators.membership import grouped_pairs
from lophoc.operators.spread import spread_join
from lophoc.sources.tables import Tables

MATERIAL_COLUMNS = (
    "id", "class_id", "group_id", "subject_id", "title", "description", "file_url", "file_type", "uploaded_by", "created_at",
)


def document_catalog(t: Tables) -> DataFrame:
    """Every document, assigned or not, with the name of its class (NULL when none)."""
    names = t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    return t.materials.select(*MATERIAL_COLUMNS).join(names, "class_id", "left").select(*MATERIAL_COLUMNS, "class_name")


DOCUMENT_CATALOG_SQL = """
SELECT m.id, m.class_id, m.group_id, m.subject_id, m.title, m.description, m.file_url, m.file_type, m.uploaded_by,
       m.created_at, c.name AS class_name
FROM materials m LEFT JOIN classes c ON c.id = m.class_id
"""


def student_documents(t: Tables) -> DataFrame:
    """Documents of each student's enrolled classes; group_id is ignored.

    Documents with no class appear for no student, and group links or bills
    give no access.  The (student, document) pairs are deduplicated on both
    keys, so the shuffle spreads a large class over many tasks.
    """
    classes = t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    docs = t.materials.filter(F.col("class_id").isNotNull()).select(
        "id", "title", "description", "file_url", "created_at", "subject_id", "class_id"
    ).join(classes, "class_id")
    enrolled = t.class_enrollments.select("student_id", "class_id").distinct()
    return spread_join(enrolled, docs, "class_id").select(
        "student_id", "id", "title", "description", "file_url", "created_at", "subject_id", "class_id", "class_name"
    )


def student_materials(t: Tables) -> DataFrame:
    """Materials each student sees through groups: those of a group's class or of the group itself.

    The visibility rule is an OR in a join condition; here it is the union of
    two equi-joins (by class and by group), deduplicated on (student, material).
    """
    mats = t.materials.select("id", "class_id", "group_id", "title", "file_url", "created_at")
    by_class = grouped_pairs(t).distinct().join(
        mats.filter(F.col("class_id").isNotNull()).select("id", "class_id"), "class_id"
    ).select("student_id", "id")
    by_group = t.student_groups.select("student_id", "group_id").join(
        mats.filter(F.col("group_id").isNotNull()).select("id", "group_id"), "group_id"
    ).select("student_id", "id")
    pairs = by_class.unionByName(by_group).distinct()
    return pairs.join(mats, "id").select("student_id", "id", "class_id", "group_id", "title", "file_url", "created_at")


def document_class_facets(t: Tables) -> DataFrame:
    """For each student, the enrolled existing classes that have at least one document."""
    with_docs = t.materials.filter(F.col("class_id").isNotNull()).select("class_id").distinct()
    classes = t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    enrolled = t.class_enrollments.select("student_id", "class_id").distinct()
    listed = classes.join(with_docs, "class_id", "left_semi")
    return spread_join(enrolled, listed, "class_id").select("student_id", "class_id", "class_name")


DOCUMENT_CLASS_FACETS_SQL = """
SELECT DISTINCT e.student_id, e.class_id, c.name AS class_name
FROM class_enrollments e JOIN classes c ON c.id = e.class_id
WHERE EXISTS (SELECT 1 FROM materials m WHERE m.class_id = e.class_id)
"""

ALL, UNASSIGNED, GENERAL = "ALL", "UNASSIGNED", "GENERAL"


def filter_documents(materials: DataFrame, subject: str = ALL, klass: str = ALL, term: str = "") -> DataFrame:
    """Documents passing the catalogue's three filters, joined by AND.

    subject: ALL, UNASSIGNED (NULL subject) or a subject id.  klass: ALL,
    GENERAL (NULL class) or a class id.  term: a plain substring of the
    title after both are lower-cased; '%' and '_' are literal characters.
    """
    cond = F.lit(True)
    if subject == UNASSIGNED:
        cond = cond & F.col("subject_id").isNull()
    elif subject != ALL:
        cond = cond & (F.col("subject_id") == subject)
    if klass == GENERAL:
        cond = cond & F.col("class_id").isNull()
    elif klass != ALL:
        cond = cond & (F.col("class_id") == klass)
    if term:
        cond = cond & F.coalesce(F.lower("title").contains(F.lower(F.lit(term))), F.lit(False))
    else:
        cond = cond & F.col("title").isNotNull()
    return materials.filter(cond).select("id", "class_id", "subject_id", "title")


def upload_file_check(t: Tables) -> DataFrame:
    """Every stored file checked against the upload rule on extensions."""
    files = t.materials.filter(F.col("file_url").isNotNull())
    ext = file_extension("file_url")
    return files.select(
        "id",
        ext.alias("ext"),
        extension_accepted(ext).alias("accepted"),
        stored_name("file_url").alias("stored_name"),
    )


UPLOAD_FILE_CHECK_SQL = r"""
WITH f AS (SELECT id, file_url, regexp_extract(file_url, '([^/]*)$', 1) AS seg FROM materials WHERE file_url IS NOT NULL)
SELECT id,
  CASE WHEN strpos(regexp_replace(seg, '^\.', ''), '.') > 0 THEN lower(regexp_extract(seg, '(\.[^.]*)$', 1)) ELSE '' END AS ext,
  regexp_matches(CASE WHEN strpos(regexp_replace(seg, '^\.', ''), '.') > 0 THEN lower(regexp_extract(seg, '(\.[^.]*)$', 1)) ELSE '' END,
                 'jpeg|jpg|png|gif|mp4|avi|pdf|doc|docx|ppt|pptx|xls|xlsx') AS accepted,
  CASE WHEN starts_with(file_url, '/uploads/') THEN substr(file_url, 10) END AS stored_name
FROM f
"""


def filter_documents_sql(subject: str, klass: str, term: str) -> str:
    conds = ["title IS NOT NULL"]
    if subject == UNASSIGNED:
        conds.append("subject_id IS NULL")
    elif subject != ALL:
        conds.append(f"subject_id = '{subject}'")
    if klass == GENERAL:
        conds.append("class_id IS NULL")
    elif klass != ALL:
        conds.append(f"class_id = '{klass}'")
    if term:
        conds.append(f"strpos(lower(title), lower('{term}')) > 0")
    return f"SELECT id, class_id, subject_id, title FROM materials WHERE {' AND '.join(conds)}"
