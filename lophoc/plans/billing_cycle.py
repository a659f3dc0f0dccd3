"""One billing round: issue batches, reconcile every batch, apply the payment feed, report.

Each step's tables are written under the run's folder and read back before
the next step, so a lost executor late in the round recomputes from the
last written step rather than from the start, and the plan of each step
stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lophoc.changes import save_change, with_added
from lophoc.changes.billing import apply_payments, collection_by_class, issue_batches, reconcile_tuitions
from lophoc.sources.tables import Tables, reload_tables, table_path


def billing_cycle(
    spark: SparkSession, t: Tables, requests: DataFrame, events: DataFrame, as_of, out_dir: str
) -> DataFrame:
    """Run the round and return the per-class collection report.

    requests: (seq, class_id, title, amount) of new batches; a NULL, zero
    or negative amount is rejected.  events: (seq, tuition_id, action, at);
    per bill the greatest seq decides and events of unknown bills are
    rejected.  Rerunning the round with the same inputs and `as_of` on its
    own output adds no bill.  Final tables: `<out_dir>/final`.
    """
    issued = issue_batches(t, requests, as_of, allow_negative=False)
    save_change(spark, issued, f"{out_dir}/issue")
    t = with_added(spark, t, f"{out_dir}/issue", ["tuition_batches", "tuitions"])

    reconciled = reconcile_tuitions(t)
    save_change(spark, reconciled, f"{out_dir}/reconcile")
    t = reload_tables(spark, t, f"{out_dir}/reconcile", ["tuitions"])

    paid = apply_payments(t, events)
    paid.tables["tuition_batches"] = t.tuition_batches
    paid.report = collection_by_class(t.with_tables(tuitions=paid.tables["tuitions"]))
    save_change(spark, paid, f"{out_dir}/final")
    t = reload_tables(spark, t, f"{out_dir}/final", ["tuition_batches", "tuitions"])
    return spark.read.parquet(table_path(f"{out_dir}/final", "_report"))
