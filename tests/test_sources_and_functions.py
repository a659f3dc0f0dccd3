"""Column functions, the validated load, the JSON export and the upload intake."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from lophoc.functions import  row_id, stored_name, upload_url
from lophoc.plans.load_validate import SchemaMismatch, load_and_validate_tables
from lophoc.session import new_output_dir
from lophoc.sources.files import ingest_files
from lophoc.sources.json_export import export_json
from lophoc.sources.schemas import SCHEMAS, TABLE_NAMES


def test_ids_and_urls(spark):
    df = spark.createDataFrame([("a", "b", "/tmp/x/Bài 1.PDF"), ("a", "b", "/tmp/y/notes")], "k1 string, k2 string, p string")
    rows = df.select(row_id("tuition", "k1", "k2").alias("i"), upload_url("p").alias("u")).collect()
    assert rows[0].i == rows[1].i and len(rows[0].i) == 36 and rows[0].i.count("-") == 4
    assert rows[0].u.startswith("/uploads/") and rows[0].u.endswith(".PDF") and rows[1].u.count(".") == 0
    names = spark.createDataFrame([("/uploads/a.pdf",), ("/files/a.pdf",), (None,)], "u string").select(stored_name("u")).collect()
    assert [r[0] for r in names] == ["a.pdf", None, None]


def _copy_with(spark, folder, name, df):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_validated_load_copies_and_fails_on_bad_schema(spark):
    out = new_output_dir(spark, "validated-load-test")
    counts = {r.table_name: r.row_count for r in load_and_validate_tables(spark, sf_dir("0.001"), out).collect()}
    assert set(counts) == set(TABLE_NAMES)
    assert counts["users"] == spark.read.parquet(sf_dir("0.001") + "/users.parquet").count()
    written = spark.read.parquet(out + "/users.parquet").schema
    assert [(f.name, f.dataType) for f in written.fields] == [(f.name, f.dataType) for f in SCHEMAS["users"].fields]
    bad = tempfile.mkdtemp(prefix="bad-tables-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet")
        if name == "classes":
            df = df.withColumn("fee", F.col("fee").cast("double"))
        if name == "users":
            df = df.drop("phone")
        _copy_with(spark, bad, name, df)
    with pytest.raises(SchemaMismatch):
        load_and_validate_tables(spark, bad, new_output_dir(spark, "validated-load-bad"))


def test_upload_intake_rules(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    for name, size in [("a.PDF", 10), ("b.docm", 10), ("c.exe", 10), ("d", 10), ("big.pdf", 60 * 1024 * 1024)]:
        with open(os.path.join(folder, name), "wb") as f:
            f.truncate(size)
    got = {os.path.basename(r.path): (r.accepted, r.reason) for r in ingest_files(spark, folder).collect()}
    assert got == {"a.PDF": (True, None), "b.docm": (True, None), "c.exe": (False, "file_type"), "d": (False, "file_type"),
                   "big.pdf": (False, "too_large")}


def test_form_rules(spark):
    from lophoc.operators.quality import validate_form

    # Made-up form entries for the test.
    regs = spark.createDataFrame(
        [("a@example.com", "An Nguyễn", None, "c1"), ("a@example", "An", "", "c1"), ("b@example.com", "B", None, "c1"),
         ("c@example.org", "Cẩm", "0" * 21, "c1"), ("d@example.net", "Dung", None, "")],
        "email string, full_name string, phone string, class_id string")
    valid, rejects = validate_form(regs, "registration")
    assert valid.count() == 1
    assert [r.reason for r in rejects.orderBy("email").collect()] == ["email", "full_name", "phone", "class_id"]
    exams = spark.createDataFrame([("KT", dt.date(2024, 1, 1), ["c1"]), ("KT", None, ["c1"]), ("", dt.date(2024, 1, 1), [])],
                                  "title string, date date, class_ids array<string>")
    assert sorted(r.reason for r in validate_form(exams, "exam")[1].collect()) == ["date", "title"]
    batches = spark.createDataFrame([("T", "c1", Decimal("-5")), ("T", "c1", Decimal("0"))], "title string, class_id string, amount decimal(15,2)")
    assert [r.reason for r in validate_form(batches, "batch")[1].collect()] == ["amount"]


def test_stored_record_rules(spark):
    from fixtures import seed_rows, tables_from
    from lophoc.operators.quality import validate_records

    rows = seed_rows()
    # Made-up accounts and batches that break one rule each.
    rows["users"] += [
        {"id": "v1", "email": "a b@example.com", "full_name": "Có Khoảng", "role": "STUDENT"},
        {"id": "v2", "email": "x@y@example.com", "full_name": "Hai A", "role": "STUDENT"},
        {"id": "v3", "email": "ok@MAIL.EXAMPLE.COM", "full_name": "Đúng", "role": "STUDENT", "phone": ""},
        {"id": "v4", "email": "p@example.com", "full_name": "Số Dài", "role": "STUDENT", "phone": "0" * 21},
        {"id": "v5", "email": "n@example.com", "full_name": "N", "role": "STUDENT"},
        {"id": "v6", "email": "t@example.example", "full_name": "Miền Lạ", "role": "STUDENT"},
    ]
    rows["tuition_batches"] += [
        {"id": "w1", "title": "", "class_id": "c10", "amount": Decimal("1")},
        {"id": "w2", "title": "Âm", "class_id": "c10", "amount": Decimal("-5")},
        {"id": "w3", "title": "Không", "class_id": "c10", "amount": Decimal("0")},
    ]
    got = {(r.table_name, r.id): r.reason for r in validate_records(tables_from(spark, rows)).collect()}
    assert got == {("users", "v1"): "email", ("users", "v2"): "email", ("users", "v4"): "phone", ("users", "v5"): "full_name",
                   ("users", "v6"): "email", ("tuition_batches", "w1"): "title", ("tuition_batches", "w3"): "amount"}
