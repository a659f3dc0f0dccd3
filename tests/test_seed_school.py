"""Answers on the seed school, worked out by hand from the rules."""

from decimal import Decimal

import datetime as dt
import pytest
from pyspark.sql import functions as F

from fixtures import seed, uid
from lophoc.changes.billing import reconcile_tuitions
from lophoc.changes.enrollment import backfill_enrollments
from lophoc.operators import billing, dashboards, documents, membership

AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return seed(spark)


def test_collection_report(t):
    rows = {r.class_name: r for r in billing.batch_collection_report(t).collect()}
    assert (rows["Hóa 10"].student_count, rows["Hóa 10"].expected, rows["Hóa 10"].collected, rows["Hóa 10"].outstanding) == (
        2, Decimal("1600000.00"), Decimal("0.00"), Decimal("1600000.00"))
    assert (rows["Hóa 11"].student_count, rows["Hóa 11"].expected, rows["Hóa 11"].collected) == (
        7, Decimal("6300000.00"), Decimal("2700000.00"))
    assert rows["Hóa 12"].outstanding == Decimal("4800000.00")


def test_admin_dashboard(t):
    r = dashboards.admin_dashboard(t).collect()[0]
    assert tuple(r) == (19, 3, 6, 5100000, 10000000)


def test_membership_sizes(t):
    counts = {m: membership.class_membership(t, m).count() for m in membership.MODES}
    assert counts == {"enrolled": 0, "grouped": 18, "any": 19, "exam": 18, "backfill": 18}


def test_documents_before_and_after_backfill(spark, t):
    assert documents.student_materials(t).count() == 36
    assert documents.student_documents(t).count() == 0
    filled = backfill_enrollments(t, AS_OF)
    assert filled.report.count() == 18
    t2 = t.with_tables(class_enrollments=filled.tables["class_enrollments"])
    assert documents.student_documents(t2).count() == 36
    assert backfill_enrollments(t2, AS_OF).report.count() == 0


def test_reconcile_before_and_after_backfill(t):
    before = reconcile_tuitions(t)
    assert before.tables["tuitions"].count() == 0
    t2 = t.with_tables(class_enrollments=backfill_enrollments(t, AS_OF).tables["class_enrollments"])
    after = reconcile_tuitions(t2)
    bills = after.tables["tuitions"]
    added = bills.filter(F.col("status") == "unpaid").join(t.tuitions.select("id"), "id", "left_anti")
    assert sorted(r.student_id for r in added.collect()) == [uid(n) for n in (1, 2, 3, 4)]
    assert bills.filter(F.col("student_id") == uid(19)).count() == 0
    d = dashboards.admin_dashboard(t2.with_tables(tuitions=bills)).collect()[0]
    assert (d.total_paid, d.total_unpaid) == (4200000, 13200000)
    again = reconcile_tuitions(t2.with_tables(tuitions=bills)).tables["tuitions"]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, bills.collect()))
