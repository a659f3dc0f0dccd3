"""Class and group changes: create, update and delete classes; create, delete,
assign, transfer and remove group memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, appended, as_of_lit, first_reason, rejected, with_rank
from lophoc.functions.formatting import blank_to_null
from lophoc.functions.ids import row_id
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

CLASS_FIELDS = ("name", "fee", "subject_id", "start_date", "end_date", "schedule")


def _cols(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]


def create_classes(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Append classes from form entries (seq, name, fee, subject_id, start_date, end_date, schedule).

    Rejected: an empty name, a negative fee.  A NULL fee becomes 0, a blank
    subject or schedule NULL (white space alone is kept); names may repeat.
    """
    req = requests.withColumn("reason", first_reason(
        ("name", F.col("name").isNull() | (F.col("name") == "")),
        ("fee", F.coalesce(F.col("fee") < 0, F.lit(False))),
    ))
    ok = req.filter(F.col("reason").isNull())
    new = ok.select(
        row_id("class", "seq", F.lit(str(as_of))).alias("id"),
        "name",
        F.coalesce(F.col("fee"), F.lit(0)).cast("decimal(15,2)").alias("fee"),
        blank_to_null("subject_id").alias("subject_id"),
        "start_date", "end_date",
        blank_to_null("schedule").alias("schedule"),
        as_of_lit(as_of).alias("created_at"),
        as_of_lit(as_of).alias("updated_at"),
    )
    extra = [c for c in requests.columns if c not in CLASS_FIELDS and c != "seq"]
    report = ok.select("seq", *extra, row_id("class", "seq", F.lit(str(as_of))).alias("id")).join(new, "id")
    return ChangeResult(
        **appended(t, classes=new),
        rejects=rejected(req, F.col("reason")),
        report=report,
        shared=[req],
    )


def update_classes(t: Tables, updates: DataFrame, as_of) -> ChangeResult:
    """Replace every field of classes (seq, id, name, fee, subject_id, start_date, end_date, schedule).

    Omitted fields are NULL in `updates` and become NULL, except an omitted
    fee, which becomes 0.  The class's ledger rows with status exactly
    'PENDING' are repriced to the new fee; bills and batches do not change.
    The last update of a class wins; unknown classes and empty names are
    rejected.
    """
    known = t.classes.select("id", F.lit(True).alias("_known"))
    checked = updates.join(known, "id", "left").transform(lambda d: with_rank(d, ["id"], descending=True)).withColumn(
        "reason", first_reason(
            ("not_found", F.col("_known").isNull()),
            ("superseded", F.col("_rank") > 1),
            ("name", F.col("name").isNull() | (F.col("name") == "")),
        )
    )
    ok = checked.filter(F.col("reason").isNull()).select(
        "id", "name",
        F.coalesce(F.col("fee"), F.lit(0)).cast("decimal(15,2)").alias("new_fee"),
        blank_to_null("subject_id").alias("subject_id"), "start_date", "end_date",
        blank_to_null("schedule").alias("schedule"),
    )
    old = t.classes.select(*_cols("classes"))
    joined = old.join(ok.select("id", *[F.col(c).alias(f"_n_{c}") for c in ok.columns if c != "id"]), "id", "left")
    hit = F.col("_n_new_fee").isNotNull()

    def pick(c, src):
        return F.when(hit, F.col(src)).otherwise(F.col(c)).alias(c)

    new_classes = joined.select(
        "id", pick("name", "_n_name"), pick("fee", "_n_new_fee"), pick("subject_id", "_n_subject_id"),
        pick("start_date", "_n_start_date"), pick("end_date", "_n_end_date"), pick("schedule", "_n_schedule"),
        "created_at", F.when(hit, as_of_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fees = ok.select(F.col("id").alias("class_id"), "new_fee")
    ledger = t.tuition_payments.select(*_cols("tuition_payments")).join(fees, "class_id", "left")
    reprice = (F.col("status") == "PENDING") & F.col("new_fee").isNotNull()
    new_ledger = ledger.select(
        *[F.when(reprice, F.col("new_fee")).otherwise(F.col("amount")).alias("amount") if c == "amount"
          else F.when(reprice, as_of_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
          else F.col(c) for c in _cols("tuition_payments")]
    )
    repriced = t.tuition_payments.filter(F.col("status") == "PENDING").groupBy(F.col("class_id").alias("id")).agg(
        F.count("*").alias("repriced")
    )
    report = ok.join(repriced, "id", "left").select(
        "id", F.col("new_fee").alias("fee"), "subject_id", "start_date", "end_date",
        F.coalesce(F.col("repriced"), F.lit(0)).cast("bigint").alias("repriced"),
    )
    return ChangeResult(
        tables={"classes": new_classes, "tuition_payments": new_ledger},
        rejects=rejected(checked, F.col("reason")),
        report=report,
        shared=[checked, ok],
    )


def create_groups(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Append groups (seq, class_id, name, description) inside existing classes."""
    known = t.classes.select(F.col("id").alias("class_id"), F.lit(True).alias("_known"))
    req = requests.join(known, "class_id", "left").withColumn("reason", first_reason(
        ("class_id", F.col("_known").isNull()),
        ("name", F.col("name").isNull() | (F.col("name") == "")),
    ))
    ok = req.filter(F.col("reason").isNull()).withColumn("id", row_id("group", "seq", F.lit(str(as_of))))
    new = ok.select(
        "id", "class_id", "name", blank_to_null("description").alias("description"),
        as_of_lit(as_of).alias("created_at"), as_of_lit(as_of).alias("updated_at"),
    )
    return ChangeResult(
        **appended(t, class_groups=new),
        rejects=rejected(req, F.col("reason")),
        report=ok.drop("_known", "reason", "description"),
        shared=[req],
    )


def delete_groups(t: Tables, group_ids: DataFrame) -> ChangeResult:
    """Remove groups with their member links and every material of the group, even one with a class."""
    gone = group_ids.select(F.col("group_id")).distinct()
    groups = t.class_groups.join(gone.withColumnRenamed("group_id", "id"), "id", "left_anti")
    links = t.student_groups.join(gone, "group_id", "left_anti")
    mats = t.materials.join(gone, "group_id", "left_anti")
    removed = [
        ("class_groups", t.class_groups.join(gone.withColumnRenamed("group_id", "id"), "id", "left_semi")),
        ("student_groups", t.student_groups.join(gone, "group_id", "left_semi")),
        ("materials", t.materials.join(gone, "group_id", "left_semi")),
    ]
    report = None
    for name, df in removed:
        part = df.agg(F.count("*").alias("removed")).select(F.lit(name).alias("table_name"), "removed")
        report = part if report is None else report.unionByName(part)
    return ChangeResult(
        tables={"class_groups": groups, "student_groups": links, "materials": mats},
        rejects=t.classes.sparkSession.createDataFrame([], "seq bigint, reason string"),
        report=report,
    )


def _group_classes(t: Tables) -> DataFrame:
    return t.class_groups.select(F.col("id").alias("group_id"), "class_id")


def assign_groups(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Link students to groups (seq, student_id, group_id), at most one group per class each.

    Rejected in seq order: a user whose role is not 'STUDENT', an unknown
    group, and a student already in a group of that class, before the job
    or through an earlier accepted request.  Enrollment is not required.
    """
    role = t.users.select(F.col("id").alias("student_id"), "role")
    existing = t.student_groups.select("student_id", "group_id").join(_group_classes(t), "group_id").select(
        "student_id", "class_id"
    ).distinct().withColumn("_already", F.lit(True))
    req = requests.join(role, "student_id", "left").join(_group_classes(t), "group_id", "left").join(
        existing, ["student_id", "class_id"], "left"
    )
    first = req.withColumn("reason", first_reason(
        ("role", F.coalesce(F.col("role") != "STUDENT", F.lit(True))),
        ("group_id", F.col("class_id").isNull()),
        ("already_in_class", F.col("_already").isNotNull()),
    ))
    candidates = first.filter(F.col("reason").isNull()).transform(lambda d: with_rank(d, ["student_id", "class_id"]))
    second = candidates.withColumn("reason", F.when(F.col("_rank") > 1, F.lit("already_in_class")))
    ok = second.filter(F.col("reason").isNull())
    new_links = ok.select(
        row_id("student_group", "student_id", "group_id").alias("id"), "student_id", "group_id",
        as_of_lit(as_of).alias("joined_at"),
    )
    return ChangeResult(
        **appended(t, student_groups=new_links),
        rejects=rejected(first, F.col("reason")).unionByName(rejected(second, F.col("reason"))),
        report=ok.select("seq", "student_id", "group_id", "class_id"),
        shared=[first, second],
    )


def transfer_groups(t: Tables, requests: DataFrame) -> ChangeResult:
    """Move links (seq, student_id, old_group_id, new_group_id), keeping the link id and join time.

    One transfer per student per call: the request with the smallest seq
    counts and the others are rejected.  Also rejected: a missing link, an
    unknown target group, and a move to a group the student is already in;
    a move to the same group succeeds and changes nothing.  The class of the
    target group is not checked.
    """
    links = t.student_groups.select("id", "student_id", F.col("group_id").alias("old_group_id"), "joined_at")
    groups = t.class_groups.select(F.col("id").alias("new_group_id"), F.lit(True).alias("_target"))
    already = t.student_groups.select("student_id", F.col("group_id").alias("new_group_id"), F.lit(True).alias("_dup"))
    req = (
        requests.transform(lambda d: with_rank(d, ["student_id"]))
        .join(links, ["student_id", "old_group_id"], "left")
        .join(groups, "new_group_id", "left")
        .join(already, ["student_id", "new_group_id"], "left")
    )
    same = F.col("old_group_id") == F.col("new_group_id")
    checked = req.withColumn("reason", first_reason(
        ("one_per_student", F.col("_rank") > 1),
        ("no_link", F.col("id").isNull()),
        ("group_id", F.col("_target").isNull()),
        ("duplicate", F.col("_dup").isNotNull() & ~same),
    ))
    ok = checked.filter(F.col("reason").isNull()).select("id", "student_id", "old_group_id", "new_group_id", "joined_at")
    moves = ok.select("id", F.col("new_group_id").alias("_new"))
    new_links = t.student_groups.join(moves, "id", "left").select(
        "id", "student_id", F.coalesce(F.col("_new"), F.col("group_id")).alias("group_id"), "joined_at"
    )
    report = ok.select("id", "student_id", F.col("new_group_id").alias("group_id"), "joined_at")
    return ChangeResult(tables={"student_groups": new_links}, rejects=rejected(checked, F.col("reason")), report=report, shared=[checked])


def remove_from_groups(t: Tables, requests: DataFrame) -> ChangeResult:
    """Delete links (seq, student_id, group_id); a missing link, or one already removed earlier in the call, is rejected."""
    present = t.student_groups.select("student_id", "group_id").distinct().withColumn("_present", F.lit(True))
    req = requests.join(present, ["student_id", "group_id"], "left").transform(lambda d: with_rank(d, ["student_id", "group_id"]))
    checked = req.withColumn("reason", first_reason(("no_link", F.col("_present").isNull() | (F.col("_rank") > 1))))
    ok = checked.filter(F.col("reason").isNull()).select("student_id", "group_id")
    remaining = t.student_groups.join(ok, ["student_id", "group_id"], "left_anti").select(*_cols("student_groups"))
    return ChangeResult(tables={"student_groups": remaining}, rejects=rejected(checked, F.col("reason")), report=ok, shared=[checked])
