"""The payment stream survives a stop and a replay, and ends where the batch job ends."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import sf_dir
from lophoc import jobs, load_tables
from lophoc.changes.billing import apply_payments
from lophoc.operators.billing import batch_collection_report
from lophoc.sources.schemas import SCHEMAS
from lophoc.streaming.payment_feed import current_bills, feed_rejects, live_report, start_live_report, start_payment_feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_and_replay(spark):
    t = load_tables(spark, sf_dir("0.01"))
    work = tempfile.mkdtemp(prefix="feed-test-")
    feed = os.path.join(work, "feed")
    events = t.payment_events.withColumn("part", (F.col("seq") % 4).cast("int"))
    for k in range(4):
        events.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(feed, f"part{k}"))
    run, live = os.path.join(work, "run"), os.path.join(work, "live")

    def read(glob, files):
        for query in start_payment_feed(spark, glob, t.tuitions, run, max_files_per_trigger=files):
            query.awaitTermination()
        start_live_report(spark, glob, t.tuitions, t.tuition_batches, t.classes, live, max_files_per_trigger=files).awaitTermination()

    read(os.path.join(feed, "part[01]"), 1)
    # Second run on the same checkpoints sees two new folders and a copy of an old one (delivery at least once).
    events.filter(F.col("part") == 0).drop("part").coalesce(1).write.parquet(os.path.join(feed, "part3copy"))
    read(os.path.join(feed, "part*"), 2)

    batch = apply_payments(t, spark.read.schema(SCHEMAS["payment_events"]).parquet(sf_dir("0.01") + "/payment_events.parquet"))
    assert _rows(current_bills(spark, run, t.tuitions)) == _rows(batch.tables["tuitions"])
    assert _rows(feed_rejects(spark, run)) == _rows(batch.rejects.dropDuplicates(["seq"]))
    assert _rows(live_report(spark, live)) == _rows(batch_collection_report(t.with_tables(tuitions=batch.tables["tuitions"])))


def test_a_job_goes_on_in_its_run_folder(spark, tmp_path):
    root, run = sf_dir("0.001"), str(tmp_path / "run")
    first = _rows(jobs.payment_feed_apply(spark, root, run))
    assert _rows(jobs.payment_feed_apply(spark, root, run)) == first
    assert len([p for p in (tmp_path / "run" / "actions" / "commits").iterdir() if p.name.isdigit()]) == 1
