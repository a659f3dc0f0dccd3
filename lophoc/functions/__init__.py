"""Column expressions used by the reports and change jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""
from lophoc.functions.grades import grade_band, grade_ratio
from lophoc.functions.ids import row_id, stored_name, upload_url
from lophoc.functions.nesting import nest

__all__ = [
    "grade_band",
    "grade_ratio",
    "nest",
    "row_id",
    "stored_name",
    "upload_url",
]
