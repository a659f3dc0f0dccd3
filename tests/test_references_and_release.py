"""Mended references against a plain version, and what leaves the school in exports and copies."""

import datetime as dt
import hashlib
import json
import os
from decimal import Decimal

import pytest

from conftest import sf_dir
from fixtures import seed_rows, tables_from, uid
from lophoc import jobs, load_tables
from lophoc.changes.references import repair_references
from lophoc.plans.data_release import pseudonymised, student_records, write_pseudonymised
from lophoc.session import new_output_dir
from lophoc.sources.tables import read_subjects


def damaged():
    """The seed school with made-up rows whose references are broken, also through other broken rows."""
    rows = seed_rows()
    rows["class_groups"] += [{"id": "g?", "class_id": "gone", "name": "G"}]
    rows["student_groups"] += [{"id": "l?", "student_id": uid(1), "group_id": "g?"}, {"id": "l!", "student_id": "nobody", "group_id": "nowhere"}]
    rows["class_enrollments"] = [{"id": "e1", "student_id": uid(1), "class_id": "c10"}, {"id": "e2", "student_id": uid(1), "class_id": "gone"}]
    rows["tuition_payments"] += [{"id": "p?", "student_id": uid(2), "class_id": "gone", "amount": Decimal(1), "status": "PAID"}, {"id": "p!", "student_id": "nobody", "class_id": "gone", "amount": Decimal(1), "status": "PAID"}]
    rows["tuition_batches"] += [{"id": "b?", "title": "B", "class_id": "gone", "amount": Decimal(1)}]
    rows["tuitions"] += [{"id": "t?", "batch_id": "b?", "student_id": uid(3), "status": "paid"}]
    rows["exams"] = [{"id": "x1", "title": "X", "date": dt.date(2024, 1, 1), "class_ids": ["c11", "gone", None, "c10", "c11"]}, {"id": "x2", "title": "X", "date": dt.date(2024, 1, 1), "class_ids": []}]
    rows["exam_grades"] = [{"id": "gr", "exam_id": "none", "student_id": uid(1)}, {"id": "gs", "exam_id": "x1", "student_id": uid(1)}]
    doc = {"title": "T", "subject_id": None}
    rows["materials"] = [
        {"id": "m1", "class_id": "c10", "group_id": "g?", **doc}, {"id": "m2", "class_id": "c10", "group_id": "nowhere", **doc}, {"id": "m3", "class_id": "gone", "group_id": "nowhere", **doc},
        {"id": "m4", "class_id": "c10", "group_id": "g10a", "title": "T", "subject_id": "s?", "uploaded_by": "nobody"}, {"id": "m5", "title": "T", "subject_id": "s1"},
    ]
    return rows


def test_references_are_mended_once(spark):
    subjects = spark.createDataFrame([("s1", "S")], "id string, name string")
    t = tables_from(spark, damaged())
    result = repair_references(t, subjects)
    assert {(r["table_name"], r["id"], r["action"], *r["broken"]) for r in result.report.collect()} == {
        ("class_groups", "g?", "removed", "class_id"), ("student_groups", "l?", "removed", "group_id"), ("student_groups", "l!", "removed", "group_id", "student_id"),
        ("class_enrollments", "e2", "removed", "class_id"), ("tuition_payments", "p?", "changed", "class_id"), ("tuition_payments", "p!", "removed", "class_id", "student_id"),
        ("tuition_batches", "b?", "removed", "class_id"), ("tuitions", "t?", "removed", "batch_id"), ("exams", "x1", "changed", "class_ids"), ("exam_grades", "gr", "removed", "exam_id"),
        ("materials", "m1", "changed", "group_id"), ("materials", "m2", "removed", "group_id"), ("materials", "m3", "changed", "class_id", "group_id"), ("materials", "m4", "changed", "subject_id", "uploaded_by"),
    }
    docs = {r["id"]: (r["class_id"], r["group_id"], r["subject_id"], r["uploaded_by"]) for r in result.tables["materials"].collect()}
    assert docs == {"m1": (None,) * 4, "m3": (None,) * 4, "m4": ("c10", "g10a", None, None), "m5": (None, None, "s1", None)}
    assert {r["id"]: r["class_ids"] for r in result.tables["exams"].collect()} == {"x1": ["c11", None, "c10", "c11"], "x2": []}
    assert [r["id"] for r in result.extra["removed_tuitions"].collect()] == ["t?"]
    assert repair_references(t.with_tables(**result.tables), subjects).report.count() == 0


def test_mending_moves_no_rows_for_a_few_broken_references(spark, capsys):
    """Neither the rows of a table nor repeated user ids are shuffled to look up the few unknown ids."""
    result = repair_references(tables_from(spark, damaged()), spark.createDataFrame([("s1", "S")], "id string, name string"))
    for name in ("student_groups", "class_enrollments", "tuition_payments", "tuitions"):
        capsys.readouterr()
        result.tables[name].explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan, name


@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_records_hold_every_row_of_a_student(spark, scale):
    t = load_tables(spark, sf_dir(scale))
    records = jobs.student_records_export(spark, sf_dir(scale))
    found = {r["student_id"]: r for r in records.collect()}
    pupils = {r["id"] for r in t.users.filter("role = 'STUDENT'").collect()}
    assert set(found) == pupils
    tables = {"enrollments": t.class_enrollments, "groups": t.student_groups, "bills": t.tuitions, "payments": t.tuition_payments, "grades": t.exam_grades}
    for name, table in tables.items():
        ids = {}
        for r in table.select("student_id", "id").collect():
            ids.setdefault(r["student_id"], []).append(r["id"])
        assert all([x["id"] for x in found[s][name]] == sorted(ids.get(s, [])) for s in pupils)


def test_records_keep_null_fields_and_empty_lists(spark, tmp_path):
    jobs.export_json(student_records(tables_from(spark, seed_rows())), str(tmp_path / "out"))
    lines = [json.loads(line) for name in os.listdir(tmp_path / "out") if name.endswith(".json") for line in open(tmp_path / "out" / name, encoding="utf-8")]
    first = next(r for r in lines if r["student_id"] == uid(19))
    assert first["phone"] is None and first["groups"] == [] and first["bills"][0]["title"] == "Học phí Hóa 11"


def test_copy_links_people_without_naming_them(spark):
    folder = sf_dir("odd")
    t, out = load_tables(spark, folder), new_output_dir(spark, "copy-test")
    keys = write_pseudonymised(t, read_subjects(spark, folder), "made-up secret", out)
    bills = {r["id"]: r["student_id"] for r in t.tuitions.collect()}
    found = {r["id"]: r["person_key"] for r in keys.filter("table_name = 'tuitions'").collect()}
    assert found == {i: hashlib.sha256(f"made-up secret{s}".encode()).hexdigest() for i, s in bills.items()}
    copies = pseudonymised(t, "made-up secret")
    names = {c for table in copies.values() for c in table.columns}
    assert not names & {"email", "full_name", "phone", "notes", "comment"} and set(os.listdir(out)) >= {f"{n}.parquet" for n in [*copies, "subjects"]}
