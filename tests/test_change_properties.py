"""Properties of the change jobs on the seed school and on random request tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures import seed, uid
from lophoc.changes import classes as class_changes
from lophoc.changes import people as people_changes
from lophoc.changes import with_rank
from lophoc.operators.quality import data_quality_audit

AS_OF = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return seed(spark)


def _jobs(spark, t):
    assign = spark.createDataFrame(
        [(i, uid(n), g) for i, (n, g) in enumerate([(1, "g10b"), (1, "g11a"), (19, "g12a"), (19, "g12b"), (99, "g10a"),
                                                     (2, "nope"), (19, "g12a")])],
        "seq long, student_id string, group_id string")
    enroll = spark.createDataFrame(
        [(i, c, s) for i, (c, s) in enumerate([("c10", uid(1)), ("c10", uid(1)), ("c11", "admin"), ("zz", uid(2)), ("c12", uid(19))])],
        "seq long, class_id string, student_id string")
    onboard = spark.createDataFrame(
        [(1, "a@example.com", "Một Hai", None, ["c10"]), (2, "a@example.com", "Ba Bốn", None, ["c11"]),
         (3, "bad", "Năm Sáu", None, ["c10"]), (4, "b@example.com", "X", None, ["c10"])],
        "seq long, email string, full_name string, phone string, class_ids array<string>")
    transfer = spark.createDataFrame(
        [(1, uid(1), "g10a", "g10b"), (2, uid(1), "g10a", "g11a"), (3, uid(2), "g10a", "g10a"), (4, uid(3), "g11a", "g11b")],
        "seq long, student_id string, old_group_id string, new_group_id string")
    return {
        "assign_groups": (assign, class_changes.assign_groups(t, assign, AS_OF)),
        "enroll_students": (enroll, people_changes.enroll_students(t, enroll, AS_OF)),
        "onboard_students": (onboard, people_changes.onboard_students(t, onboard, AS_OF)),
        "transfer_groups": (transfer, class_changes.transfer_groups(t, transfer)),
    }


def test_every_request_is_accepted_or_rejected_once(spark, t):
    for name, (requests, result) in _jobs(spark, t).items():
        accepted = result.report.count()
        rejected = result.rejects.select("seq").distinct().count()
        assert result.rejects.count() == rejected, name
        assert accepted + rejected == requests.count(), name


def test_no_change_job_adds_a_breach(spark, t):
    before = {tuple(r) for r in data_quality_audit(t).collect()}
    for name, (_, result) in _jobs(spark, t).items():
        after_t = t.with_tables(**result.tables)
        after = {tuple(r) for r in data_quality_audit(after_t).collect()}
        assert after <= before, (name, after - before)


def test_rank_by_aggregate_equals_window_rank(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 3)) for i in range(300)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, k1 string, k2 int")
    for descending in (False, True):
        order = F.col("seq").desc() if descending else F.col("seq")
        want = df.withColumn("_w", F.least(F.row_number().over(Window.partitionBy("k1", "k2").orderBy(order)), F.lit(2)))
        got = with_rank(df, ["k1", "k2"], descending=descending)
        a = sorted((r.seq, r._rank) for r in got.collect())
        b = sorted((r.seq, r._w) for r in want.collect())
        assert a == b


def test_deletion_counts_equal_row_by_row_diff(spark):
    from fixtures import seed_rows, tables_from
    from lophoc.changes import save_change
    from lophoc.plans.cascade import delete_classes
    from lophoc.plans.diff import diff_report
    from lophoc.session import new_output_dir
    from lophoc.sources.tables import read_table

    rows = seed_rows()
    rows["class_enrollments"] = [
        {"id": "e1", "student_id": uid(1), "class_id": "c10"},
        {"id": "e2", "student_id": uid(2), "class_id": "c10"}, {"id": "e3", "student_id": uid(2), "class_id": "c11"},
    ]
    rows["materials"].append({"id": "mg", "group_id": "g10a", "title": "Nhóm", "uploaded_by": uid(1)})
    t = tables_from(spark, rows)
    ids = spark.createDataFrame([("c10",)], "class_id string")
    for result in (delete_classes(t, ids), people_changes.delete_students(t, spark.createDataFrame([(1, uid(2))], "seq long, id string"))):
        out = new_output_dir(spark, "diff-check")
        counted = {r.table_name: (r.removed, r.changed) for r in save_change(spark, result, out).collect()}
        after = {n: read_table(spark, out, n) for n in result.tables}
        before = {n: t.as_dict()[n] for n in result.tables}
        diffed = {r.table_name: (r.removed, r.changed) for r in diff_report(before, after).collect()}
        assert counted == diffed


def test_only_new_rows_are_written_and_read_back_with_the_old(spark, t):
    from lophoc.changes import save_change, with_added
    from lophoc.session import new_output_dir
    from lophoc.sources.tables import read_table

    def rows(df):
        return sorted(map(str, df.collect()))

    for name in ("onboard_students", "enroll_students", "assign_groups"):
        result = _jobs(spark, t)[name][1]
        out, whole = new_output_dir(spark, "added"), new_output_dir(spark, "whole")
        save_change(spark, result, out)
        save_change(spark, result, whole, whole=True)
        after = with_added(spark, t, out, list(result.added)).as_dict()
        for table, new in result.added.items():
            assert rows(read_table(spark, f"{out}/added", table)) == rows(new)
            assert rows(after[table]) == rows(read_table(spark, whole, table)) == rows(result.tables[table])


def test_onboarding_ids_repeat_on_rerun(spark, t):
    req = spark.createDataFrame([(1, "moi@example.com", "Bạn Mới", None, ["c10", "c11"])],
                                "seq long, email string, full_name string, phone string, class_ids array<string>")

    def ids():
        res = people_changes.onboard_students(t, req, AS_OF)
        return sorted(r.id for r in res.tables["users"].filter("email = 'moi@example.com'").collect()) + sorted(
            r.id for r in res.tables["class_enrollments"].collect()) + sorted(r.id for r in res.tables["tuition_payments"].collect())

    first = ids()
    assert first == ids() and len(first) == 1 + 2 + 20
