"""Billing changes: issue batches, reconcile bills with enrollments, payments, deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, appended, as_of_lit, first_reason, rejected
from lophoc.functions.ids import row_id
from lophoc.sources.tables import Tables

BILL_COLUMNS = ("id", "batch_id", "student_id", "status", "paid_at")


def _enrolled(t: Tables) -> DataFrame:
    return t.class_enrollments.select("class_id", "student_id").distinct()


def new_bill_id(batch_id, student_id):
    return row_id("tuition", batch_id, student_id)


def issue_batches(t: Tables, requests: DataFrame, as_of, allow_negative: bool = True) -> ChangeResult:
    """Create batches from requests (seq, class_id, title, amount) and bill every enrolled student.

    Rejected: a NULL or zero amount (and a negative one unless
    `allow_negative`), an empty title, an unknown class.  A class without
    enrollments still gets its batch.  A request whose batch already exists
    (a rerun with the same `as_of`) adds nothing.
    """
    known = t.classes.select(F.col("id").alias("class_id"), F.lit(True).alias("_known"))
    req = requests.join(known, "class_id", "left").withColumn(
        "batch_id", row_id("tuition_batch", "seq", "class_id", "title", F.lit(str(as_of)))
    )
    bad_amount = F.col("amount").isNull() | (F.col("amount") == 0)
    if not allow_negative:
        bad_amount = bad_amount | (F.col("amount") < 0)
    req = req.withColumn("reason", first_reason(
        ("amount", bad_amount),
        ("title", F.col("title").isNull() | (F.col("title") == "")),
        ("class_id", F.col("_known").isNull()),
    ))
    ok = req.filter(F.col("reason").isNull())
    fresh = ok.join(t.tuition_batches.select(F.col("id").alias("batch_id")), "batch_id", "left_anti")
    new_batches = fresh.select(
        F.col("batch_id").alias("id"), "title", "class_id", F.col("amount").cast("decimal(15,2)").alias("amount"),
        as_of_lit(as_of).alias("created_at"),
    )
    new_bills = fresh.select("batch_id", "class_id").join(_enrolled(t), "class_id").select(
        new_bill_id("batch_id", "student_id").alias("id"), "batch_id", "student_id",
        F.lit("unpaid").alias("status"), F.lit(None).cast("timestamp").alias("paid_at"),
    )
    counts = new_bills.groupBy("batch_id").agg(F.count("*").alias("n"))
    report = fresh.join(counts, "batch_id", "left").select(
        *[c for c in requests.columns if c not in ("class_id", "amount")],
        "class_id", F.col("amount").cast("decimal(15,2)").alias("amount"),
        F.col("batch_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("student_count"),
    )
    return ChangeResult(
        **appended(t, tuition_batches=new_batches, tuitions=new_bills),
        rejects=rejected(req, F.col("reason")),
        report=report,
        shared=[req],
    )


def reconcile_tuitions(t: Tables, batch_ids: DataFrame | None = None) -> ChangeResult:
    """Bring the bills of every batch (or of `batch_ids`) in line with its class's enrollments.

    Bills of students no longer enrolled are removed whatever their status;
    enrolled students without a bill get an unpaid one with an id derived
    from (batch, student), so a rerun on the output changes nothing.  Bills
    of unknown batches are left as they are.

    One full outer join of the bills with the expected (batch, student)
    pairs tags every bill as kept, removed or untouched and every missing
    pair as added; the join key includes the student, so the school-wide
    batch is spread over many tasks.
    """
    batches = t.tuition_batches.select(F.col("id").alias("batch_id"), "class_id")
    if batch_ids is not None:
        batches = batches.join(batch_ids.select("batch_id"), "batch_id", "left_semi")
    expected = batches.join(_enrolled(t), "class_id").select("batch_id", "student_id", F.lit(True).alias("_expected"))
    scope = batches.select("batch_id", F.lit(True).alias("_in_scope")).distinct()
    bills = t.tuitions.select(*BILL_COLUMNS).join(scope, "batch_id", "left")
    tagged = bills.join(expected, ["batch_id", "student_id"], "full_outer").select(
        F.coalesce(F.col("id"), new_bill_id("batch_id", "student_id")).alias("id"),
        "batch_id", "student_id",
        F.coalesce(F.col("status"), F.lit("unpaid")).alias("status"),
        "paid_at",
        F.when(F.col("id").isNull(), F.lit("added"))
        .when(F.col("_in_scope").isNull(), F.lit("untouched"))
        .when(F.col("_expected").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept")).alias("action"),
    )
    new_bills = tagged.filter(F.col("action") != "removed").select(*BILL_COLUMNS)
    report = tagged.filter(F.col("action").isin("added", "removed")).groupBy("batch_id", "action").agg(
        F.count("*").alias("bills")
    )
    return ChangeResult(
        tables={"tuitions": new_bills},
        rejects=t.tuitions.sparkSession.createDataFrame([], "seq bigint, reason string"),
        report=report,
        extra={"removed_bills": tagged.filter(F.col("action") == "removed").select(*BILL_COLUMNS)},
        shared=[tagged],
    )


def latest_payment_actions(events: DataFrame) -> DataFrame:
    """(tuition_id, action, at) of the event with the greatest seq per bill.

    Delivery is at least once: copies of an event share its seq, so taking
    the maximum is unaffected by repeats and by arrival order.
    """
    latest = events.groupBy("tuition_id").agg(F.max(F.struct("seq", "action", "at")).alias("e"))
    return latest.select("tuition_id", F.col("e.seq").alias("seq"), F.col("e.action").alias("action"), F.col("e.at").alias("at"))


def apply_actions(bills: DataFrame, latest: DataFrame) -> DataFrame:
    """Bills after their latest action: 'pay' sets 'paid' and paid_at, 'unpay' sets 'unpaid' and clears it."""
    joined = bills.join(latest.withColumnRenamed("tuition_id", "id"), "id", "left")
    act = F.col("action")
    return joined.select(
        "id", "batch_id", "student_id",
        F.when(act == "pay", F.lit("paid")).when(act == "unpay", F.lit("unpaid")).otherwise(F.col("status")).alias("status"),
        F.when(act == "pay", F.col("at")).when(act == "unpay", F.lit(None).cast("timestamp")).otherwise(F.col("paid_at")).alias("paid_at"),
    )


def apply_payments(t: Tables, events: DataFrame) -> ChangeResult:
    """Apply pay and unpay actions (seq, tuition_id, action, at) to the bills.

    Per bill the action with the greatest seq decides, whatever its time.
    Actions on unknown bills, and actions other than pay or unpay, are
    rejected; bills without an action keep every value.
    """
    bill_ids = t.tuitions.select(F.col("id").alias("tuition_id")).distinct()
    ev = events.select("seq", "tuition_id", "action", "at").dropDuplicates(["seq"])
    checked = ev.join(bill_ids.withColumn("_known", F.lit(True)), "tuition_id", "left").withColumn(
        "reason", first_reason(
            ("unknown_bill", F.col("_known").isNull()),
            ("unknown_action", ~F.col("action").isin("pay", "unpay")),
        )
    )
    good = checked.filter(F.col("reason").isNull()).select("seq", "tuition_id", "action", "at")
    latest = latest_payment_actions(good)
    new_bills = apply_actions(t.tuitions.select(*BILL_COLUMNS), latest)
    return ChangeResult(tables={"tuitions": new_bills}, rejects=rejected(checked, F.col("reason")), report=latest, shared=[checked])


def delete_batches(t: Tables, batch_ids: DataFrame) -> ChangeResult:
    """Remove the batches and all their bills, paid or not."""
    gone = batch_ids.select("batch_id")
    batches = t.tuition_batches.join(gone.withColumnRenamed("batch_id", "id"), "id", "left_anti")
    bills = t.tuitions.join(gone, "batch_id", "left_anti")
    counts = t.tuitions.groupBy("batch_id").agg(F.count("*").alias("bills_removed"))
    report = counts.join(gone, "batch_id", "left_semi")
    return ChangeResult(
        tables={"tuition_batches": batches, "tuitions": bills},
        rejects=batch_ids.sparkSession.createDataFrame([], "seq bigint, reason string"),
        report=report,
    )


def collection_by_class(t: Tables) -> DataFrame:
    """Per existing class with a batch: batches, bills, expected, collected, outstanding."""
    from lophoc.operators.billing import TOTAL, bill_counts

    batches = t.tuition_batches.join(t.classes.select(F.col("id").alias("class_id")), "class_id", "left_semi")
    counts = bill_counts(t.tuitions)
    per_batch = batches.join(counts, batches["id"] == counts["batch_id"], "left").select(
        "class_id", "amount",
        F.coalesce(F.col("bill_count"), F.lit(0)).alias("n"),
        F.coalesce(F.col("paid_count"), F.lit(0)).alias("paid"),
    )
    agg = per_batch.groupBy("class_id").agg(
        F.count("*").alias("batch_count"),
        F.sum("n").alias("bill_count"),
        F.sum(F.col("amount") * F.col("n")).cast(TOTAL).alias("expected"),
        F.sum(F.col("amount") * F.col("paid")).cast(TOTAL).alias("collected"),
    )
    return agg.select(
        "class_id", F.col("batch_count").cast("bigint"), F.col("bill_count").cast("bigint"), "expected", "collected",
        (F.col("expected") - F.col("collected")).cast(TOTAL).alias("outstanding"),
    )


def _uuid_sql(h: str) -> str:
    return f"substr({h},1,8)||'-'||substr({h},9,4)||'-'||substr({h},13,4)||'-'||substr({h},17,4)||'-'||substr({h},21,12)"


RECONCILE_TUITIONS_SQL = f"""
WITH exp AS (SELECT DISTINCT b.id AS batch_id, e.student_id FROM tuition_batches b JOIN class_enrollments e ON e.class_id = b.class_id)
SELECT t.id, t.batch_id, t.student_id, t.status, t.paid_at FROM tuitions t
WHERE t.batch_id NOT IN (SELECT id FROM tuition_batches)
   OR EXISTS (SELECT 1 FROM exp WHERE exp.batch_id = t.batch_id AND exp.student_id = t.student_id)
UNION ALL
SELECT {_uuid_sql("md5('tuition|' || batch_id || '|' || student_id)")}, batch_id, student_id, 'unpaid', NULL::TIMESTAMPTZ
FROM exp WHERE NOT EXISTS (SELECT 1 FROM tuitions t WHERE t.batch_id = exp.batch_id AND t.student_id = exp.student_id)
"""


CLASS_COLLECTION_REPORT_SQL = """
WITH per_batch AS (
  SELECT b.id, b.class_id, b.amount,
    (SELECT count(*) FROM tuitions t WHERE t.batch_id = b.id) AS n,
    (SELECT count(*) FROM tuitions t WHERE t.batch_id = b.id AND t.status = 'paid') AS p
  FROM tuition_batches b WHERE b.class_id IN (SELECT id FROM classes))
SELECT class_id, count(*)::BIGINT AS batch_count, sum(n)::BIGINT AS bill_count, sum(amount * n)::DECIMAL(25,2) AS expected,
       sum(amount * p)::DECIMAL(25,2) AS collected, (sum(amount * n) - sum(amount * p))::DECIMAL(25,2) AS outstanding
FROM per_batch GROUP BY class_id
"""
