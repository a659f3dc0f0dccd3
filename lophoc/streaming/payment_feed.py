"""Apply the payment feed to the bills as a stream, and keep the collection report current.

The feed arrives as Parquet files of (seq, tuition_id, action, at,
received_at) rows, delivered at least once and partly out of order.  Per
bill, the action with the greatest seq decides.  A streaming aggregation keeps
that action for every bill in Spark's state store; a maximum is unaffected by
repeats and by arrival order.  Whoever needs the current bills reads the state
of the last finished micro-batch and joins it to the bills.

Everything a run knows lies under its `run` folder, and a stopped run goes on
from there:
    actions/   checkpoint and state of the greatest action per bill
    refusals/  checkpoint of the query that lists rejected events
    rejects/   (seq, reason) of events that name no bill or no known action
    report/    the collection report after each micro-batch, with its number as epoch
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lophoc.changes.billing import apply_actions
from lophoc.operators.billing import collection_report
from lophoc.sources.schemas import SCHEMAS

BILL_COLUMNS = ("id", "batch_id", "student_id", "status", "paid_at")
ACTIONS = ("pay", "unpay")


def read_feed(spark: SparkSession, events_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["payment_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(events_path)


def last_actions(events: DataFrame) -> DataFrame:
    """(tuition_id, last): the action with the greatest seq of each bill, as (seq, action, at)."""
    known = events.filter(F.col("action").isin(*ACTIONS))
    return known.groupBy("tuition_id").agg(F.max(F.struct("seq", "action", "at")).alias("last"))


def _started(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_payment_feed(
    spark: SparkSession, events_path: str, bills: DataFrame, run: str, *, every: str | None = None, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Start the two queries that keep the last action per bill and list rejected events.

    They process what has arrived and stop, or, with `every` ('1 minute'), run until stopped.
    """
    events = read_feed(spark, events_path, max_files_per_trigger)
    bill_ids = bills.select(F.col("id").alias("tuition_id"), F.lit(True).alias("known")).distinct()
    reason = F.when(F.col("known").isNull(), F.lit("unknown_bill")).when(~F.col("action").isin(*ACTIONS), F.lit("unknown_action"))
    refused = events.join(bill_ids, "tuition_id", "left").select("seq", reason.alias("reason")).filter("reason IS NOT NULL")
    return [
        _started(last_actions(events).writeStream.outputMode("update").format("noop"), f"{run}/actions", every),
        _started(refused.writeStream.format("parquet").option("path", f"{run}/rejects"), f"{run}/refusals", every),
    ]


def current_bills(spark: SparkSession, run: str, bills: DataFrame) -> DataFrame:
    """Every bill after all actions that the run has read; bills without an action keep every value."""
    state = spark.read.format("statestore").load(f"{run}/actions")
    last = state.select("key.tuition_id", F.col("value.max").alias("last"))
    return apply_actions(bills.select(*BILL_COLUMNS), last.select("tuition_id", "last.action", "last.at"))


def feed_rejects(spark: SparkSession, run: str) -> DataFrame:
    """(seq, reason) of rejected events, once each."""
    return spark.read.schema("seq bigint, reason string").parquet(f"{run}/rejects").dropDuplicates(["seq"])


def start_live_report(
    spark: SparkSession, events_path: str, bills: DataFrame, batches: DataFrame, classes: DataFrame, run: str,
    *, every: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the query that writes the collection report anew after each micro-batch.

    Each report costs one pass over the bills, so `every` should leave time for it.
    """
    def report(last: DataFrame, epoch: int) -> None:
        now = apply_actions(bills.select(*BILL_COLUMNS), last.select("tuition_id", "last.action", "last.at"))
        rows = collection_report(batches, classes, now).withColumn("epoch", F.lit(epoch).cast("bigint"))
        rows.write.mode("append").partitionBy("epoch").parquet(f"{run}/report")

    last = last_actions(read_feed(spark, events_path, max_files_per_trigger))
    return _started(last.writeStream.outputMode("complete").foreachBatch(report), f"{run}/actions", every)


def live_report(spark: SparkSession, run: str) -> DataFrame:
    """The newest collection report; a micro-batch repeated after a failure wrote the same rows twice."""
    reports = spark.read.parquet(f"{run}/report")
    newest = reports.agg(F.max("epoch")).first()[0]
    return reports.filter(F.col("epoch") == newest).drop("epoch").dropDuplicates(["batch_id"])


_LATEST_SQL = """
  (SELECT tuition_id, arg_max(action, seq) AS action, arg_max("at", seq) AS "at"
   FROM (SELECT DISTINCT seq, tuition_id, action, "at" FROM payment_events) GROUP BY tuition_id)
"""

PAYMENT_FEED_APPLY_SQL = f"""
SELECT t.id, t.batch_id, t.student_id,
  CASE ev.action WHEN 'pay' THEN 'paid' WHEN 'unpay' THEN 'unpaid' ELSE t.status END AS status,
  CASE ev.action WHEN 'pay' THEN ev."at" WHEN 'unpay' THEN NULL ELSE t.paid_at END AS paid_at
FROM tuitions t LEFT JOIN {_LATEST_SQL} ev ON ev.tuition_id = t.id
"""

LIVE_COLLECTION_REPORT_SQL = f"""
WITH bills AS ({PAYMENT_FEED_APPLY_SQL})
SELECT b.id AS batch_id, b.title, c.name AS class_name,
  (SELECT count(*) FROM bills x WHERE x.batch_id = b.id)::BIGINT AS student_count,
  CAST(b.amount * (SELECT count(*) FROM bills x WHERE x.batch_id = b.id) AS DECIMAL(25,2)) AS expected,
  CAST(b.amount * (SELECT count(*) FROM bills x WHERE x.batch_id = b.id AND x.status = 'paid') AS DECIMAL(25,2)) AS collected,
  CAST(b.amount * (SELECT count(*) FROM bills x WHERE x.batch_id = b.id AND x.status <> 'paid') AS DECIMAL(25,2)) AS outstanding
FROM tuition_batches b JOIN classes c ON c.id = b.class_id
"""
