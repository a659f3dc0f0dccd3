"""One test per surprising rule, on rows the tests build."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import seed, seed_rows, tables_from, ts, uid
from lophoc.changes import classes as class_changes
from lophoc.changes import grades as grade_changes
from lophoc.changes import people as people_changes
from lophoc.functions import grade_band
from lophoc.operators import billing, dashboards, people
from lophoc.plans.cascade import class_deletion_cascade, delete_classes
from lophoc.session import new_output_dir

AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def test_grade_bands(spark):
    cases = [("8", "10", "high"), ("5", "10", "mid"), ("4.99", "10", "low"), ("2.4", "3", "mid"), ("1", "0", "high"),
             ("0", "0", "low"), (None, "10", "none"), ("3", None, "high"), ("0", None, "low")]
    df = spark.createDataFrame(cases, "s string, m string, want string").select(
        F.col("s").cast("decimal(5,2)").alias("s"), F.col("m").cast("decimal(5,2)").alias("m"), "want")
    got = [(r.band, r.want) for r in df.select(grade_band("s", "m").alias("band"), "want").collect()]
    assert all(a == b for a, b in got), got


def test_typed_scores(spark):
    t = seed(spark)
    grades = spark.createDataFrame(
        [("g1", "e1", uid(1), Decimal("5.00"), "cũ"), ("g2", "e1", uid(2), Decimal("6.00"), "cũ"),
         ("g3", "e1", uid(3), Decimal("7.00"), "cũ"), ("g4", "e1", uid(4), Decimal("8.00"), "cũ"),
         ("g5", "e1", uid(5), Decimal("9.00"), "cũ")],
        "id string, exam_id string, student_id string, score decimal(5,2), comment string",
    ).withColumn("updated_at", F.lit(ts(1)))
    t = t.with_tables(exam_grades=grades)
    entries = spark.createDataFrame(
        [(1, "e1", uid(1), "0", ""), (2, "e1", uid(2), "", "x"), (3, "e1", uid(3), None, "x"), (4, "e1", uid(4), "8.125", "tốt"),
         (5, "e1", uid(5), "1000", "x"), (6, "e1", uid(6), "abc", "x"), (7, "e1", uid(7), " 7.5 ", None)],
        "seq long, exam_id string, student_id string, score string, comment string",
    )
    res = grade_changes.merge_grades(t, entries, AS_OF)
    out = {r.student_id: (r.id, r.score, r.comment) for r in res.tables["exam_grades"].collect()}
    assert out[uid(1)] == ("g1", Decimal("0.00"), None)
    assert uid(2) not in out and uid(3) not in out
    assert out[uid(4)] == ("g4", Decimal("8.13"), "tốt")
    assert out[uid(5)] == ("g5", Decimal("9.00"), "cũ")
    assert out[uid(7)][1] == Decimal("7.50")
    assert {r.seq: r.reason for r in res.rejects.collect()} == {5: "score", 6: "score"}


def test_money_truncated_after_summing(spark):
    rows = seed_rows()
    rows["tuition_batches"].append({"id": "bx", "title": "Lẻ", "class_id": "c10", "amount": Decimal("0.75"), "created_at": ts(900)})
    rows["tuitions"] += [{"id": "tx1", "batch_id": "bx", "student_id": uid(1), "status": "paid"},
                         {"id": "tx2", "batch_id": "bx", "student_id": uid(2), "status": "paid"},
                         {"id": "tx3", "batch_id": "bx", "student_id": uid(3), "status": "partial"}]
    t = tables_from(spark, rows)
    a1 = billing.batch_collection_report(t).filter("batch_id = 'bx'").collect()[0]
    assert (a1.collected, a1.outstanding) == (Decimal("1.50"), Decimal("0.75"))
    a2 = dashboards.admin_dashboard(t).collect()[0]
    assert a2.total_paid == 5100001
    a3 = {r.student_id: r for r in dashboards.student_summary(t).collect()}
    assert a3[uid(3)].unpaid_tuition == 0 and a3[uid(3)].total_fee == 0
    assert a3[uid(5)].unpaid_tuition == 800000


def test_every_page_continues_the_one_before(spark):
    rows = seed_rows()
    born = [None, None, *[dt.datetime(2024, 3, 1 + i // 8, 23, 59, tzinfo=dt.timezone.utc) for i in range(20)], dt.datetime(1969, 12, 31, 5, tzinfo=dt.timezone.utc)]
    rows["users"] = [{"id": f"s{i:02}", "email": f"s{i}@example.com", "full_name": "Học Sinh", "role": "STUDENT", "created_at": at} for i, at in enumerate(born)]
    t = tables_from(spark, rows)
    order = [f"s{i:02}" for i in (0, 1, *range(18, 22), *range(10, 18), *range(2, 10), 22)]
    found = [r for page in range(1, 6) for r in sorted(people.students_page(t, page, 5).collect(), key=lambda r: r.position)]
    assert [(r.id, r.position, r.total_items, r.total_pages) for r in found] == [(s, i, 23, 5) for i, s in enumerate(order, 1)]
    assert people.students_page(t, 6, 5).count() == 0


def test_onboarding_repeats(spark):
    t = seed(spark)
    req = spark.createDataFrame(
        [(1, "moi@example.com", "Bạn Mới", None, ["c10", "c10"]), (2, "moi@example.com", "Bạn Khác", None, ["c11"]),
         (3, "student1@example.com", "Trùng", None, ["c11"]), (4, "khac@example.com", "Lớp Lạ", None, ["zz"]),
         (5, "rong@example.com", "Không Lớp", None, [])],
        "seq long, email string, full_name string, phone string, class_ids array<string>",
    )
    res = people_changes.onboard_students(t, req, AS_OF)
    rep = res.report.collect()
    assert [(r.email, r.class_count, r.ledger_total) for r in rep] == [("moi@example.com", 1, Decimal("800000.00"))]
    assert {r.seq: r.reason for r in res.rejects.collect()} == {2: "email_taken", 3: "email_taken", 4: "class_ids", 5: "class_ids"}
    assert res.tables["tuition_payments"].count() == 19


def test_class_update_without_fee(spark):
    t = seed(spark)
    upd = spark.createDataFrame([(1, "c10", "Hóa 10 mới", None, None, None, None, None)],
                                "seq long, id string, name string, fee decimal(15,2), subject_id string, start_date date, "
                                "end_date date, schedule string")
    res = class_changes.update_classes(t, upd, AS_OF)
    c = {r.id: r for r in res.tables["classes"].collect()}
    assert c["c10"].fee == Decimal("0.00") and c["c10"].subject_id is None and c["c10"].schedule is None
    ledger = res.tables["tuition_payments"].filter("class_id = 'c10'").collect()
    assert sorted((r.status, r.amount) for r in ledger)[0] == ("PAID", Decimal("800000.00"))
    assert all(r.amount == 0 for r in ledger if r.status == "PENDING")
    assert res.report.collect()[0].repriced == 4


def test_delete_class_cascade(spark):
    rows = seed_rows()
    rows["class_enrollments"] = [
        {"id": "e1", "student_id": uid(1), "class_id": "c10"},
        {"id": "e2", "student_id": uid(2), "class_id": "c10"}, {"id": "e3", "student_id": uid(2), "class_id": "c11"},
    ]
    rows["exams"] = [{"id": "x1", "title": "KT", "date": dt.date(2024, 5, 1), "max_score": Decimal("10"), "class_ids": ["c10", "c11", "c10"]}]
    rows["exam_grades"] = [{"id": "gr1", "exam_id": "x1", "student_id": uid(1), "score": Decimal("5")}]
    rows["materials"].append({"id": "mg", "class_id": None, "group_id": "g10a", "title": "Nhóm", "file_url": "/uploads/g.pdf",
                              "uploaded_by": uid(1)})
    t = tables_from(spark, rows)
    res = delete_classes(t, spark.createDataFrame([("c10",)], "class_id string"))
    users = {r.id for r in res.tables["users"].collect()}
    assert uid(1) not in users and uid(2) in users
    mats = {r.id: r for r in res.tables["materials"].collect()}
    assert mats["m100"].class_id is None and mats["m100"].group_id is None
    assert mats["mg"].group_id is None and mats["mg"].uploaded_by is None  # a document of the class's group stays
    assert [r.class_ids for r in res.tables["exams"].collect()] == [["c11"]]
    assert res.tables["exam_grades"].count() == 0
    assert res.tables["tuition_payments"].filter("class_id = 'c10'").count() == 0
    out = new_output_dir(spark, "cascade-test")
    ids = spark.createDataFrame([("c10",)], "class_id string")
    report = {r.table_name: (r.removed, r.changed) for r in class_deletion_cascade(spark, t, ids, out).collect()}
    assert report["users"] == (1, 0) and report["classes"] == (1, 0) and report["exams"] == (0, 1)
    assert report["class_enrollments"] == (2, 0) and report["materials"] == (0, 3)


def test_roster_counts_unpaid_bills_of_all_classes(spark):
    rows = seed_rows()
    rows["class_enrollments"] = [{"id": "e1", "student_id": uid(8), "class_id": "c10"}]
    r = billing.class_roster(tables_from(spark, rows)).collect()
    assert [(x.class_id, x.id, x.unpaid_count) for x in r] == [("c10", uid(8), 1)]


def test_partial_bill_is_owed_but_not_dashboard_unpaid(spark):
    rows = seed_rows()
    rows["tuitions"][0]["status"] = "partial"
    t = tables_from(spark, rows)
    before = dashboards.admin_dashboard(seed(spark)).collect()[0]
    after = dashboards.admin_dashboard(t).collect()[0]
    assert after.total_paid + after.total_unpaid < before.total_paid + before.total_unpaid


def test_audit_finds_planted_breaches(spark):
    from lophoc.operators.quality import data_quality_audit

    rows = seed_rows()
    # Made-up broken rows: a repeated id, an unknown role, a long name, an orphan group and class, a repeated pair.
    rows["users"].append(dict(rows["users"][1], role="student"))
    rows["users"][2]["full_name"] = "x" * 256
    rows["student_groups"].append({"id": "lz", "student_id": uid(1), "group_id": "nope"})
    rows["exams"] = [{"id": "x1", "title": "KT", "date": dt.date(2024, 5, 1), "class_ids": ["c10", "gone", "gone"]}]
    rows["tuitions"].append(dict(rows["tuitions"][0], id="tdup"))
    got = {tuple(r)[:4]: r.n for r in data_quality_audit(tables_from(spark, rows)).collect()}
    assert got[("users", "duplicate", "id", uid(1))] == 2
    assert got[("users", "enum", "role", uid(1))] == 1
    assert got[("users", "length", "full_name", uid(2))] == 1
    assert got[("student_groups", "orphan", "group_id", "nope")] == 1
    assert got[("exams", "orphan", "class_ids", "gone")] == 1
    assert got[("tuitions", "duplicate", "batch_id|student_id", "b10|" + uid(5))] == 2
    assert got[("users", "duplicate", "email", "student1@example.com")] == 2
    assert len(got) == 7
