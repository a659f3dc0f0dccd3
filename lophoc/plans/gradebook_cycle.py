"""One gradebook round: every exam's roster, then a merge of grade entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lophoc.changes import save_change
from lophoc.changes.grades import merge_grades
from lophoc.operators.grades import exam_gradebook
from lophoc.sources.tables import Tables, table_path


def gradebook_cycle(spark: SparkSession, t: Tables, entries: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Write every exam's gradebook, merge `entries` into the grades, and return the new grades table.

    entries: (seq, exam_id, student_id, score, comment) with the score as
    typed text; see `merge_grades`.  Replaced grades keep their ids, and
    grades outside every roster are kept untouched.
    """
    exam_gradebook(t).write.mode("errorifexists").parquet(table_path(out_dir, "_gradebook"))
    merged = merge_grades(t, entries, as_of)
    save_change(spark, merged, out_dir)
    return spark.read.parquet(table_path(out_dir, "exam_grades"))
