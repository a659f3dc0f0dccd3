"""Reports without a SQL statement, checked against brute-force computations."""

from pyspark.sql import functions as F

from conftest import sf_dir
from lophoc import load_tables
from lophoc.operators.membership import approx_class_student_counts, class_membership


def test_approx_counts_within_five_percent(spark):
    t = load_tables(spark, sf_dir("0.01"))
    exact = class_membership(t, "any").groupBy("class_id").agg(F.count("*").alias("exact"))
    approx = approx_class_student_counts(t)
    joined = exact.join(approx, "class_id", "full_outer").collect()
    assert joined and all(r.exact is not None and r.approx_students is not None for r in joined)
    assert max(abs(r.approx_students - r.exact) / r.exact for r in joined) <= 0.05
