"""Settling open bills with money that the older payment ledger records as paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lophoc.operators.billing import TOTAL
from lophoc.operators.spread import spread_join
from lophoc.sources.tables import Tables


def settle_bills_from_ledger(t: Tables) -> DataFrame:
    """The bills after each student's ledger money of a class has paid the bills of that class, oldest first.

    Money is what the student's PAID ledger rows of the class add up to.  Bills that are 'paid' already use it up
    first.  The rest goes to open bills in the order of their batches (unknown dates last, ties by bill id): a bill
    covered in full becomes 'paid' with the latest payment date, one covered in part 'partial'.  Bills of an unknown
    batch, or of one without a positive amount, take no part.  from_ledger is what a bill took, else 0; a second run
    changes no status or date.
    """
    money = t.tuition_payments.filter("status = 'PAID' AND class_id IS NOT NULL").groupBy("student_id", "class_id").agg(
        F.sum("amount").alias("money"), F.max("payment_date").alias("last_paid")
    )
    batches = t.tuition_batches.filter("amount > 0").select(F.col("id").alias("batch_id"), "class_id", "amount", F.col("created_at").alias("issued"))
    bills = spread_join(t.tuitions.select("id", "batch_id", "student_id", "status", "paid_at"), batches, "batch_id", how="left")
    rows = bills.join(money, ["student_id", "class_id"], "left")

    own = Window.partitionBy("student_id", "class_id")  # a student's bills in one class
    in_order = own.orderBy(F.col("issued").asc_nulls_last(), "id").rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.col("status").isin("unpaid", "partial")
    used = F.coalesce(F.sum(F.when(F.col("status") == "paid", F.col("amount"))).over(own), F.lit(0))
    before = F.coalesce(F.sum(F.when(is_open, F.col("amount"))).over(in_order), F.lit(0))
    left = F.greatest(F.col("money") - used - before, F.lit(0))
    took = F.coalesce(F.when(is_open, F.least("amount", left)), F.lit(0)).cast(TOTAL)
    rows = rows.withColumn("from_ledger", took)
    full, some = F.col("from_ledger") == F.col("amount"), F.col("from_ledger") > 0
    return rows.select(
        "id", "batch_id", "student_id", F.when(some & full, F.lit("paid")).when(some, F.lit("partial")).otherwise(F.col("status")).alias("status"),
        F.when(some & full, F.col("last_paid")).otherwise(F.col("paid_at")).alias("paid_at"), "from_ledger",
    )


SETTLE_BILLS_FROM_LEDGER_SQL = """
WITH money AS (SELECT student_id, class_id, sum(amount) AS money, max(payment_date) AS last_paid FROM tuition_payments WHERE status = 'PAID' GROUP BY ALL),
part AS (
  SELECT t.id, t.status, b.amount, m.money, m.last_paid,
    coalesce(sum(b.amount) FILTER (t.status = 'paid') OVER (PARTITION BY t.student_id, b.class_id), 0) AS used,
    coalesce(sum(b.amount) FILTER (t.status <> 'paid') OVER (PARTITION BY t.student_id, b.class_id ORDER BY b.created_at NULLS LAST, t.id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id AND b.amount > 0 JOIN money m ON m.student_id = t.student_id AND m.class_id = b.class_id),
taken AS (SELECT id, amount, last_paid, least(amount, money - used - earlier) AS n FROM part WHERE status IN ('unpaid', 'partial') AND money - used - earlier > 0)
SELECT t.id, t.batch_id, t.student_id, CASE WHEN n = amount THEN 'paid' WHEN n > 0 THEN 'partial' ELSE t.status END AS status,
  CASE WHEN n = amount THEN last_paid ELSE t.paid_at END AS paid_at, coalesce(n, 0)::DECIMAL(25,2) AS from_ledger
FROM tuitions t LEFT JOIN taken x ON x.id = t.id
"""
