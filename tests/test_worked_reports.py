"""Reports on a small built school, with answers worked out by hand, and the rules on odd input."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import PAID, UNPAID, seed_rows, tables_from, ts, uid
from lophoc.changes.grades import parse_score
from lophoc.operators import billing, documents, people, quality
from lophoc.plans.load_validate import SchemaMismatch, check_schema
from lophoc.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def school(spark):
    """The seed school with students 5 and 7 enrolled in the second class, 5 in the first too, and the admin in the third."""
    rows = seed_rows()
    pairs = [(uid(5), "c11"), (uid(7), "c11"), (uid(5), "c10"), ("admin", "c12")]
    rows["class_enrollments"] = [{"id": f"e{i}", "student_id": s, "class_id": c, "enrolled_at": ts(i)} for i, (s, c) in enumerate(pairs)]
    rows["tuition_batches"].append({"id": "none", "title": "No class", "class_id": "gone", "amount": Decimal(5), "created_at": ts(1)})
    rows["materials"].append({"id": "loose", "title": "For one group", "group_id": "g10a", "created_at": ts(2)})
    return tables_from(spark, rows)


def test_class_batches_count_bills_even_without_a_class(school):
    found = {r["id"]: (r["class_id"], r["student_count"]) for r in billing.class_batches(school).collect()}
    assert found == {"none": ("gone", 0), **{f"b{c[1:]}": (c, len(PAID[c]) + len(UNPAID[c])) for c in PAID}}


def test_class_roster_lists_enrolled_students_with_all_their_unpaid_bills(school):
    rows = sorted((r["class_id"], r["id"], r["unpaid_count"]) for r in billing.class_roster(school).collect())
    assert rows == [("c10", "u05", 1), ("c11", "u05", 1), ("c11", "u07", 0)]
    labels = {(r["class_id"], r["id"]): r["label"] for r in billing.class_roster_labels(school).collect()}
    assert labels == {("c10", "u05"): "Thiếu 1 buổi", ("c11", "u05"): "Thiếu 1 buổi", ("c11", "u07"): "Nộp đủ"}


def test_documents_follow_enrollment_and_materials_follow_groups(school):
    found = sorted((r["student_id"], r["id"]) for r in documents.student_documents(school).collect())
    assert found == [("admin", "m120"), ("admin", "m121"), ("u05", "m100"), ("u05", "m101"), ("u05", "m110"), ("u05", "m111"), ("u07", "m110"), ("u07", "m111")]
    seen = {}
    for r in documents.student_materials(school).collect():
        seen.setdefault(r["student_id"], set()).add(r["id"])
    assert seen["u01"] == {"m100", "m101", "loose"} and seen["u04"] == {"m100", "m101"} and len(seen) == 18


def test_student_directory_lists_classes_and_unpaid_bills(school):
    rows = {r["id"]: ([c["id"] for c in r["classes"]], r["unpaid_count"]) for r in people.student_directory(school).collect()}
    assert len(rows) == 19 and rows["u05"] == (["c10", "c11"], 1) and rows["u07"] == (["c11"], 0) and rows["u19"] == ([], 0)


def test_scores_are_rounded_once(spark):
    texts = ["7.12499999999", "7.125", " 8 ", "-0.005", "x", "", None]
    values = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "score string").select(parse_score("score")).collect()]
    assert [None if v is None else float(v) for v in values] == [7.12, 7.13, 8.0, -0.01, None, None, None]


def test_audit_speaks_of_one_row_for_row_rules(spark):
    rows = seed_rows()
    rows["users"] += [{"id": "twice", "email": f"t{i}@example.com", "full_name": "T", "role": "GUEST", "created_at": ts(0)} for i in range(2)]
    found = {(r["rule"], r["key"]): r["n"] for r in quality.data_quality_audit(tables_from(spark, rows)).filter("table_name = 'users'").collect()}
    assert found == {("enum", "twice"): 1, ("duplicate", "twice"): 2}


@pytest.mark.parametrize("change", [lambda df: df.drop("phone"), lambda df: df.withColumn("phone", F.lit(1))])
def test_every_part_file_is_checked(spark, tmp_path, change):
    users, path = spark.createDataFrame([], SCHEMAS["users"]), str(tmp_path / "users.parquet")
    users.coalesce(1).write.parquet(path)
    check_schema(spark, str(tmp_path), "users")
    change(users).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="phone"):
        check_schema(spark, str(tmp_path), "users")


def test_every_form_names_the_first_field_it_refuses(spark):
    rows = seed_rows()
    rows["class_enrollments"] = [{"id": f"e{n}", "student_id": uid(n), "class_id": "c10"} for n in range(1, 19)]
    rows["users"][2]["phone"] = "0" * 21
    rows["classes"][0]["fee"] = Decimal(-1)
    rows["class_groups"][0]["name"] = ""
    rows["materials"][0]["file_url"] = None
    rows["materials"][1]["title"] = ""
    rows["tuition_batches"][0]["amount"] = Decimal(0)
    rows["exams"] = [{"id": "x", "title": "T", "date": ts(0).date(), "class_ids": []}]
    # Addresses in the seed end in .com; the last student is in no class.
    assert sorted(tuple(r) for r in quality.form_entry_check(tables_from(spark, rows)).collect()) == sorted([
        ("registration", "u02", "phone"), ("registration", "u19", "class_id"), ("new_student", "u19", "class_ids"),
        ("student_update", "u19", "class_ids"), ("profile", "u02", "phone"), ("class", "c10", "fee"), ("group", "g10a", "name"),
        ("material", "m100", "file"), ("material", "m101", "title"), ("document", "m101", "title"), ("batch", "b10", "amount"), ("exam", "x", "class_ids"),
    ])


def test_registration_can_ask_for_a_uuid(spark):
    ids = ["c10", "123e4567-e89b-12d3-a456-426614174000", None]
    df = spark.createDataFrame([("a@example.com", "An", None, i) for i in ids], "email string, full_name string, phone string, class_id string")
    assert quality.validate_form(df, "registration", uuid_ids=True)[0].count() == 1
    assert quality.validate_form(df, "registration")[0].count() == 2
