"""Enrollment backfill: enroll every student-class pair known from group links or the ledger."""

from __future__ import annotations


from lophoc.changes import ChangeResult, no_rejects
from lophoc.changes.people import new_enrollments
from lophoc.operators.membership import class_membership
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables


def backfill_enrollments(t: Tables, as_of) -> ChangeResult:
    """Add an enrollment, stamped `as_of`, for each group-link or ledger pair that enrollments lack.

    The pairs are deduplicated, compared with the enrollments by an anti
    join on (student_id, class_id), and given ids derived from the pair;
    running the job on its own output adds nothing.
    """
    pairs = class_membership(t, "backfill")
    missing = pairs.join(t.class_enrollments.select("student_id", "class_id"), ["student_id", "class_id"], "left_anti")
    added = new_enrollments(missing, as_of)
    cols = [f.name for f in SCHEMAS["class_enrollments"].fields]
    return ChangeResult(
        tables={"class_enrollments": t.class_enrollments.select(*cols).unionByName(added)},
        rejects=no_rejects(t.users.sparkSession),
        report=added,
        shared=[missing],
    )


ENROLLMENT_BACKFILL_SQL = """
WITH p AS (SELECT sg.student_id, g.class_id FROM student_groups sg JOIN class_groups g ON g.id = sg.group_id
           UNION SELECT student_id, class_id FROM tuition_payments WHERE class_id IS NOT NULL)
SELECT student_id, class_id, enrolled_at FROM class_enrollments
UNION ALL
SELECT student_id, class_id, TIMESTAMPTZ '2025-08-01 00:00:00+00' FROM p
WHERE NOT EXISTS (SELECT 1 FROM class_enrollments e WHERE e.student_id = p.student_id AND e.class_id = p.class_id)
"""
