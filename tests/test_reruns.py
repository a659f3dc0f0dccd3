"""Reruns of the reconcile and backfill jobs on their own output change nothing."""

import datetime as dt

from conftest import sf_dir
from lophoc import load_tables
from lophoc.changes import save_change
from lophoc.changes.billing import reconcile_tuitions
from lophoc.changes.enrollment import backfill_enrollments
from lophoc.session import new_output_dir
from lophoc.sources.tables import reload_tables

AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reconcile_twice(spark):
    t = load_tables(spark, sf_dir("0.01"))
    out = new_output_dir(spark, "reconcile-once")
    save_change(spark, reconcile_tuitions(t), out)
    t1 = reload_tables(spark, t, out, ["tuitions"])
    again = reconcile_tuitions(t1)
    assert _rows(again.tables["tuitions"]) == _rows(t1.tuitions)
    assert again.report.count() == 0


def test_backfill_twice(spark):
    t = load_tables(spark, sf_dir("0.01"))
    out = new_output_dir(spark, "backfill-once")
    save_change(spark, backfill_enrollments(t, AS_OF), out)
    t1 = reload_tables(spark, t, out, ["class_enrollments"])
    assert backfill_enrollments(t1, AS_OF).report.count() == 0
