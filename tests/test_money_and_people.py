"""Payment history, merged accounts, clashing lessons and other reports on small built schools."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import sf_dir
from fixtures import seed_rows, tables_from, ts, uid
from lophoc.changes.accounts import merge_duplicate_accounts
from lophoc.changes.billing import apply_payments
from lophoc.operators.payment_history import bill_status_history, payment_feed_lag
from lophoc.operators.quality import data_quality_audit
from lophoc.operators.receivables import receivables_by_month


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("slice_size", [1, 50, 1 << 20])
def test_history_and_lag_do_not_depend_on_how_the_feed_is_cut(tables01, slice_size):
    assert rows_of(bill_status_history(tables01, slice_size)) == rows_of(bill_status_history(tables01, 700))
    assert rows_of(payment_feed_lag(tables01, slice_size)) == rows_of(payment_feed_lag(tables01, 700))


def test_last_period_is_the_state_after_the_feed(tables01):
    last = {}
    for r in bill_status_history(tables01).collect():
        if r["valid_to"] is None:
            assert r["tuition_id"] not in last
            last[r["tuition_id"]] = (r["status"], r["paid_at"])
    now = apply_payments(tables01, tables01.payment_events).tables["tuitions"]
    assert last == {r["id"]: (r["status"], r["paid_at"]) for r in now.collect()}


def test_a_bill_paid_twice_and_taken_back(spark):
    rows = seed_rows()
    bill = next(b for b in rows["tuitions"] if b["status"] == "unpaid")["id"]
    # Made-up actions: the second payment changes nothing but the time, one event arrives twice, one names no bill.
    acts = [(1, "pay"), (2, "pay"), (2, "pay"), (5, "unpay"), (6, "unpay")]
    rows["payment_events"] = [{"seq": s, "tuition_id": bill, "action": a, "at": ts(10 - s), "received_at": ts(10 + s)} for s, a in acts]
    rows["payment_events"].append({"seq": 3, "tuition_id": "none", "action": "pay", "at": ts(1), "received_at": ts(13)})
    t = tables_from(spark, rows)
    found = sorted(tuple(r)[1:] for r in bill_status_history(t).filter(f"tuition_id = '{bill}'").collect())
    naive = [ts(11).replace(tzinfo=None), ts(15).replace(tzinfo=None), ts(8).replace(tzinfo=None)]
    assert found == [(1, "unpaid", None, naive[0], None), (2, "paid", naive[0], naive[1], naive[2]), (3, "unpaid", naive[1], None, None)]


def test_merging_accounts_keeps_the_better_row_and_can_be_repeated(spark):
    rows = seed_rows()
    for n, email in ((2, "STUDENT1@example.com"), (3, "Student1@Example.com")):
        rows["users"][n]["email"] = email
    assert rows["users"][1]["id"] == uid(1)
    rows["users"][1]["created_at"] = None  # so another account is the oldest
    rows["users"][2]["created_at"], rows["users"][3]["created_at"] = ts(2), ts(1)
    rows["class_enrollments"] = [{"id": f"e{i}", "student_id": uid(s), "class_id": c} for i, (s, c) in enumerate([(1, "c10"), (2, "c10"), (1, "c11"), (7, "c10")])]
    rows["tuitions"] = [{"id": f"t{s}", "batch_id": "b10", "student_id": uid(s), "status": "paid" if s == 1 else "partial"} for s in (1, 2, 3, 7)]
    rows["exam_grades"] = [{"id": f"g{s}", "exam_id": "x", "student_id": uid(s), "score": None if s == 3 else Decimal(s)} for s in (3, 2, 1)]
    rows["materials"] = [{"id": "m", "title": "T", "uploaded_by": uid(2)}]
    t = tables_from(spark, rows)
    merged = merge_duplicate_accounts(t)
    found = {tuple(r) for r in merged.report.filter("table_name <> 'student_groups' AND table_name <> 'tuition_payments'").collect()}
    kept = uid(3)
    assert found == {(table, i, kept, action) for table, i, action in [
        ("users", uid(1), "removed"), ("users", uid(2), "removed"), ("class_enrollments", "e0", "moved"), ("class_enrollments", "e1", "removed"),
        ("class_enrollments", "e2", "moved"), ("tuitions", "t1", "moved"), ("tuitions", "t2", "removed"), ("tuitions", "t3", "removed"),
        ("exam_grades", "g1", "moved"), ("exam_grades", "g2", "removed"), ("exam_grades", "g3", "removed"), ("materials", "m", "moved")]}
    assert {(r["id"], r["student_id"]) for r in merged.tables["tuitions"].collect()} == {("t1", kept), ("t7", uid(7))}
    again = merge_duplicate_accounts(t.with_tables(**merged.tables))
    assert again.report.count() == 0 and rows_of(again.tables["exam_grades"]) == rows_of(merged.tables["exam_grades"])


def test_closing_balance_is_what_is_not_paid(tables01):
    last = {}
    for r in receivables_by_month(tables01).collect():
        last[r["class_id"]] = max(last.get(r["class_id"], (r["month"], 0)), (r["month"], r["closing"]))
    open_bills = tables01.tuitions.join(tables01.tuition_batches.selectExpr("id AS batch_id", "class_id", "amount"), "batch_id")
    owed = {r[0]: r[1] for r in open_bills.groupBy("class_id").agg({"amount": "sum"}).select("class_id", "sum(amount)").collect()}
    unpaid = {r[0]: r[1] for r in open_bills.filter("status <> 'paid'").groupBy("class_id").agg({"amount": "sum"}).collect()}
    assert {c: closing for c, (_, closing) in last.items()} == {c: unpaid.get(c, 0) for c in owed if c in last}


def test_long_file_links_are_reported(spark):
    rows = seed_rows()
    rows["materials"][0]["file_url"], rows["materials"][1]["file_url"] = "/uploads/" + "x" * 1016, "/uploads/" + "x" * 1015
    found = [tuple(r) for r in data_quality_audit(tables_from(spark, rows)).filter("rule = 'length'").collect()]
    assert found == [("materials", "length", "file_url", rows["materials"][0]["id"], 1)]
