"""Money owed to the school: per class and month, and bills long overdue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lophoc.operators.billing import TOTAL
from lophoc.sources.tables import Tables


def utc_month(timestamp: str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_utc_timestamp(timestamp, F.current_timezone()), "month")


def receivables_by_month(t: Tables) -> DataFrame:
    """Per class and calendar month: opening balance, billed, collected and closing balance.

    A bill costs its batch's amount, is billed in the batch's month, and if 'paid' is collected in the month of
    paid_at, or when it was billed if that is missing.  Every class has a row for each month from its first bill to
    the last month of any class.  Bills are counted per batch and month before anything is joined.
    """
    batches = t.tuition_batches.filter(F.col("created_at").isNotNull()).join(t.classes.select(F.col("id").alias("class_id")), "class_id", "left_semi")
    batches = batches.select(F.col("id").alias("batch_id"), "class_id", "amount", utc_month("created_at").alias("issued"))
    paid = F.col("status") == "paid"
    bills = t.tuitions.groupBy("batch_id", paid.alias("paid"), F.when(paid, utc_month("paid_at")).alias("paid_month")).agg(F.count("*").alias("n"))
    costs = bills.join(batches, "batch_id").withColumn("cost", F.col("amount") * F.col("n"))
    none = F.lit(0).cast("decimal(35,2)")
    entries = costs.select("class_id", F.col("issued").alias("month"), F.col("cost").alias("billed"), none.alias("collected")).unionByName(
        costs.filter("paid").select("class_id", F.coalesce("paid_month", "issued").alias("month"), none.alias("billed"), F.col("cost").alias("collected"))
    )
    sums = entries.groupBy("class_id", "month").agg(F.sum("billed").alias("billed"), F.sum("collected").alias("collected"))
    last = sums.agg(F.max("month")).scalar()
    months = sums.groupBy("class_id").agg(F.min("month").alias("first")).select("class_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    billed, collected = (F.coalesce(name, F.lit(0)) for name in ("billed", "collected"))
    closing = F.sum(billed - collected).over(Window.partitionBy("class_id").orderBy("month"))  # a class has one row per month
    rows = months.join(sums, ["class_id", "month"], "left").withColumn("closing", closing)
    return rows.select(
        "class_id", "month", (F.col("closing") - billed + collected).cast(TOTAL).alias("opening"),
        billed.cast(TOTAL).alias("billed"), collected.cast(TOTAL).alias("collected"), F.col("closing").cast(TOTAL).alias("closing"),
    )


RECEIVABLES_BY_MONTH_SQL = """
WITH bills AS (
  SELECT b.class_id, b.amount, t.status = 'paid' AS paid, date_trunc('month', b.created_at)::DATE AS issued,
    coalesce(date_trunc('month', t.paid_at), date_trunc('month', b.created_at))::DATE AS settled
  FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id JOIN classes c ON c.id = b.class_id WHERE b.created_at IS NOT NULL),
entries AS (
  SELECT class_id, issued AS month, amount AS billed, 0 AS collected FROM bills
  UNION ALL SELECT class_id, settled, 0, amount FROM bills WHERE paid),
months AS (
  SELECT class_id, unnest(generate_series(min(month)::TIMESTAMP, (SELECT max(month) FROM entries)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM entries GROUP BY class_id),
sums AS (
  SELECT m.class_id, m.month, coalesce(sum(billed), 0) AS billed, coalesce(sum(collected), 0) AS collected
  FROM months m LEFT JOIN entries e ON e.class_id = m.class_id AND e.month = m.month GROUP BY ALL),
balances AS (SELECT *, sum(billed - collected) OVER (PARTITION BY class_id ORDER BY month) AS closing FROM sums)
SELECT class_id, month, (closing - billed + collected)::DECIMAL(25,2) AS opening, billed::DECIMAL(25,2) AS billed,
  collected::DECIMAL(25,2) AS collected, closing::DECIMAL(25,2) AS closing
FROM balances
"""


def overdue_bills(t: Tables, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per class and student, the unpaid and partly paid bills whose batch was issued at least `days` before `as_of`.

    owed counts partly paid bills in full.  Bills of an unknown batch, class or student are left out; whether the
    student is still enrolled does not matter.
    """
    now = F.lit(as_of).cast("timestamp")
    age = F.unix_micros(now) - F.unix_micros("created_at")
    classes = t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    batches = t.tuition_batches.filter(age >= days * 86_400_000_000).select(F.col("id").alias("batch_id"), "class_id", "amount", "created_at").join(classes, "class_id")
    owing = t.tuitions.filter(F.col("status").isin("unpaid", "partial")).select("batch_id", "student_id").join(batches, "batch_id")
    sums = owing.groupBy("class_id", "student_id", "class_name").agg(
        F.count("*").alias("bill_count"), F.sum("amount").cast(TOTAL).alias("owed"), F.min("created_at").alias("oldest_issued")
    )
    people = t.users.select(F.col("id").alias("student_id"), "full_name", "email", "phone")
    open_for = F.floor((F.unix_micros(now) - F.unix_micros("oldest_issued")) / 86_400_000_000).cast("int")
    return sums.join(people, "student_id").select(
        "class_id", "student_id", "class_name", "full_name", "email", "phone", "bill_count", "owed", "oldest_issued", open_for.alias("days_open")
    )


def overdue_bills_sql(as_of: str, days: int = 30) -> str:
    return f"""
SELECT b.class_id, t.student_id, c.name AS class_name, u.full_name, u.email, u.phone, count(*)::BIGINT AS bill_count,
  sum(b.amount)::DECIMAL(25,2) AS owed, min(b.created_at) AS oldest_issued,
  (epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(min(b.created_at))) // 86400000000 AS days_open
FROM tuitions t JOIN tuition_batches b ON b.id = t.batch_id JOIN classes c ON c.id = b.class_id JOIN users u ON u.id = t.student_id
WHERE t.status IN ('unpaid', 'partial') AND b.created_at <= TIMESTAMPTZ '{as_of}' - INTERVAL {days} DAY
GROUP BY ALL
"""
