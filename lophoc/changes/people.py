"""Account changes: onboarding, renames with class lists, profile edits, enrollments, deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, appended, as_of_lit, first_reason, rejected, row_losses, with_rank
from lophoc.functions.ids import row_id
from lophoc.functions.rules import email_ok
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

TOTAL = "decimal(25,2)"


def _cols(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]


def _fees(t: Tables) -> DataFrame:
    return t.classes.select(F.col("id").alias("class_id"), F.coalesce(F.col("fee"), F.lit(0)).cast("decimal(15,2)").alias("fee"))


def paid_ledger_rows(pairs: DataFrame, as_of, note: str) -> DataFrame:
    """One PAID ledger row per (student_id, class_id, fee), the way enrolling records a payment."""
    return pairs.select(
        row_id("tuition_payment", "student_id", "class_id", F.lit(note), F.lit(str(as_of))).alias("id"),
        "student_id", "class_id", F.col("fee").alias("amount"), as_of_lit(as_of).alias("payment_date"),
        F.lit("PAID").alias("status"), F.lit(None).cast("string").alias("payment_method"),
        F.lit(None).cast("string").alias("notes"), as_of_lit(as_of).alias("created_at"), as_of_lit(as_of).alias("updated_at"),
    )


def new_enrollments(pairs: DataFrame, as_of) -> DataFrame:
    return pairs.select(
        row_id("class_enrollment", "student_id", "class_id").alias("id"), "student_id", "class_id",
        as_of_lit(as_of).alias("enrolled_at"),
    )


def _class_check(requests: DataFrame, t: Tables, key: str) -> DataFrame:
    """Per request (by `key`): distinct listed classes with fees, and whether any is unknown or the list empty."""
    listed = requests.select(key, F.explode_outer(F.array_distinct("class_ids")).alias("class_id"))
    with_fee = listed.join(_fees(t), "class_id", "left")
    status = with_fee.groupBy(key).agg(
        F.count("class_id").alias("_n_classes"),
        F.count_if(F.col("class_id").isNotNull() & F.col("fee").isNull()).alias("_n_unknown"),
    )
    return with_fee.filter(F.col("class_id").isNotNull()), status


def onboard_students(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Create STUDENT accounts (seq, email, full_name, phone, class_ids), enroll them and record PAID ledger rows.

    Rejected in seq order: an e-mail equal (case-sensitively) to an existing
    one or to one accepted earlier in the call; no class id or an unknown
    one; a name or e-mail that breaks the registration rules.  Repeated
    class ids count once.  New ids derive from the e-mail, so a rerun gives
    the same ids.
    """
    classes, status = _class_check(requests, t, "seq")
    taken = t.users.select("email", F.lit(True).alias("_taken")).distinct()
    name_len = F.length("full_name")
    req = requests.join(status, "seq", "left").join(taken, "email", "left")
    first = req.withColumn("reason", first_reason(
        ("email_taken", F.col("_taken").isNotNull()),
        ("class_ids", F.coalesce(F.col("_n_classes"), F.lit(0)) == 0),
        ("class_ids", F.col("_n_unknown") > 0),
        ("email", ~email_ok("email")),
        ("full_name", ~((name_len >= 2) & (name_len <= 255))),
        ("phone", F.coalesce(F.length("phone") > 20, F.lit(False))),
    ))
    second = with_rank(first.filter(F.col("reason").isNull()), ["email"]).withColumn(
        "reason", F.when(F.col("_rank") > 1, F.lit("email_taken"))
    )
    ok = second.filter(F.col("reason").isNull()).withColumn("user_id", row_id("user", "email"))
    users = ok.select(
        F.col("user_id").alias("id"), "email", "full_name", F.lit("STUDENT").alias("role"), "phone",
        as_of_lit(as_of).alias("created_at"), as_of_lit(as_of).alias("updated_at"),
    )
    pairs = ok.select("seq", F.col("user_id").alias("student_id")).join(classes, "seq")
    ledger = paid_ledger_rows(pairs, as_of, "onboard")
    totals = pairs.groupBy("seq").agg(F.count("*").alias("class_count"), F.sum("fee").cast(TOTAL).alias("ledger_total"))
    report = ok.join(totals, "seq").select(
        "seq", F.col("user_id").alias("id"), "email", "full_name",
        F.col("class_count").cast("bigint"), "ledger_total",
    )
    return ChangeResult(
        **appended(t, users=users, class_enrollments=new_enrollments(pairs, as_of), tuition_payments=ledger),
        rejects=rejected(first, F.col("reason")).unionByName(rejected(second, F.col("reason"))),
        report=report,
        shared=[classes, first, second],
    )


def update_students(t: Tables, updates: DataFrame, as_of) -> ChangeResult:
    """Rename students and replace their class lists (seq, id, full_name, class_ids).

    Rejected: an unknown account, an empty name, an empty class list or an
    unknown class; the last update of an account wins.  The role is not
    checked.  Enrollments outside the list are removed; each class gained
    gets an enrollment and a PAID ledger row at its fee (0 when NULL).
    Group links, bills and earlier ledger rows stay, and updated_at is not
    touched.
    """
    classes, status = _class_check(updates, t, "seq")
    known = t.users.select("id", F.lit(True).alias("_known"))
    req = updates.join(status, "seq", "left").join(known, "id", "left").transform(lambda d: with_rank(d, ["id"], descending=True))
    checked = req.withColumn("reason", first_reason(
        ("not_found", F.col("_known").isNull()),
        ("superseded", F.col("_rank") > 1),
        ("full_name", F.col("full_name").isNull() | (F.col("full_name") == "")),
        ("class_ids", F.coalesce(F.col("_n_classes"), F.lit(0)) == 0),
        ("class_ids", F.col("_n_unknown") > 0),
    ))
    ok = checked.filter(F.col("reason").isNull()).select("seq", F.col("id").alias("student_id"), "full_name")
    wanted = ok.select("seq", "student_id").join(classes, "seq").select("student_id", "class_id", "fee")
    current = t.class_enrollments.join(ok.select("student_id"), "student_id", "left_semi")
    removed = current.join(wanted, ["student_id", "class_id"], "left_anti")
    gained = wanted.join(t.class_enrollments.select("student_id", "class_id"), ["student_id", "class_id"], "left_anti")
    enrollments = t.class_enrollments.select(*_cols("class_enrollments")).join(
        removed.select("id"), "id", "left_anti"
    ).unionByName(new_enrollments(gained, as_of))
    ledger = t.tuition_payments.select(*_cols("tuition_payments")).unionByName(paid_ledger_rows(gained, as_of, "update"))
    names = ok.select(F.col("student_id").alias("id"), F.col("full_name").alias("_new_name"))
    users = t.users.select(*_cols("users")).join(names, "id", "left").select(
        *[F.coalesce(F.col("_new_name"), F.col("full_name")).alias("full_name") if c == "full_name" else F.col(c)
          for c in _cols("users")]
    )
    added = gained.groupBy("student_id").agg(F.count("*").alias("added"), F.sum("fee").alias("ledger_added"))
    dropped = removed.groupBy("student_id").agg(F.count("*").alias("removed"))
    report = ok.join(added, "student_id", "left").join(dropped, "student_id", "left").select(
        "seq", F.col("student_id").alias("id"), "full_name",
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.col("ledger_added"), F.lit(0)).cast(TOTAL).alias("ledger_added"),
    )
    return ChangeResult(
        tables={"users": users, "class_enrollments": enrollments, "tuition_payments": ledger},
        rejects=rejected(checked, F.col("reason")),
        report=report,
        shared=[classes, checked],
    )


def update_profiles(t: Tables, edits: DataFrame, as_of) -> ChangeResult:
    """Partial profile edits (seq, id, email, full_name, phone, set_phone); NULL means 'not given'.

    `set_phone` tells "set the phone, possibly to NULL" from "leave it".
    Rejected: an unknown account; an e-mail that breaks the e-mail rule or
    equals, case-sensitively, the e-mail of another account, including one
    set by an earlier accepted edit.  Accepted edits stamp updated_at.
    """
    known = t.users.select("id", F.lit(True).alias("_known"))
    owners = t.users.select(F.col("email"), F.col("id").alias("_owner"))
    req = edits.join(known, "id", "left").transform(lambda d: with_rank(d, ["id"], descending=True))
    req = req.join(owners, "email", "left")
    first = req.withColumn("reason", first_reason(
        ("not_found", F.col("_known").isNull()),
        ("superseded", F.col("_rank") > 1),
        ("email", F.col("email").isNotNull() & ~email_ok("email")),
        ("email_taken", F.col("_owner").isNotNull() & (F.col("_owner") != F.col("id"))),
    ))
    # Two edits that claim the same new e-mail: the earlier one wins.  Several owners
    # of one e-mail in the stored table give one row per owner; any foreign owner rejects.
    first = first.groupBy(*[c for c in first.columns if c not in ("_owner", "reason")]).agg(
        F.max("reason").alias("reason")
    )
    candidates = first.filter(F.col("reason").isNull())
    second = with_rank(candidates.drop("_rank"), ["email"]).withColumn(
        "reason", F.when(F.col("email").isNotNull() & (F.col("_rank") > 1), F.lit("email_taken"))
    )
    ok = second.filter(F.col("reason").isNull()).select(
        "id", F.col("email").alias("_email"), F.col("full_name").alias("_name"), F.col("phone").alias("_phone"),
        F.col("set_phone").alias("_set_phone"),
    )
    joined = t.users.select(*_cols("users")).join(ok, "id", "left")
    hit = F.col("_set_phone").isNotNull()
    users = joined.select(
        "id",
        F.coalesce(F.col("_email"), F.col("email")).alias("email"),
        F.coalesce(F.col("_name"), F.col("full_name")).alias("full_name"),
        "role",
        F.when(F.coalesce(F.col("_set_phone"), F.lit(False)), F.col("_phone")).otherwise(F.col("phone")).alias("phone"),
        "created_at",
        F.when(hit, as_of_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    report = users.join(ok.select("id"), "id", "left_semi").select("id", "email", "full_name", "phone", "updated_at")
    return ChangeResult(
        tables={"users": users},
        rejects=rejected(first, F.col("reason")).unionByName(rejected(second, F.col("reason"))),
        report=report,
        shared=[first, second],
    )


def enroll_students(t: Tables, requests: DataFrame, as_of) -> ChangeResult:
    """Enroll (seq, class_id, student_id) and record a PAID ledger row at the class fee (0 when NULL).

    Rejected in seq order: a user who is not a STUDENT, an unknown class,
    and a pair already enrolled or accepted earlier in the call.
    """
    role = t.users.select(F.col("id").alias("student_id"), "role")
    enrolled = t.class_enrollments.select("student_id", "class_id").distinct().withColumn("_enrolled", F.lit(True))
    req = requests.join(role, "student_id", "left").join(_fees(t), "class_id", "left").join(
        enrolled, ["student_id", "class_id"], "left"
    )
    first = req.withColumn("reason", first_reason(
        ("role", F.coalesce(F.col("role") != "STUDENT", F.lit(True))),
        ("class_id", F.col("fee").isNull()),
        ("already_enrolled", F.col("_enrolled").isNotNull()),
    ))
    second = with_rank(first.filter(F.col("reason").isNull()), ["student_id", "class_id"]).withColumn(
        "reason", F.when(F.col("_rank") > 1, F.lit("already_enrolled"))
    )
    ok = second.filter(F.col("reason").isNull()).select("seq", "student_id", "class_id", "fee")
    return ChangeResult(
        **appended(t, class_enrollments=new_enrollments(ok, as_of), tuition_payments=paid_ledger_rows(ok, as_of, "enroll")),
        rejects=rejected(first, F.col("reason")).unionByName(rejected(second, F.col("reason"))),
        report=ok.select("seq", "student_id", "class_id", F.col("fee").alias("amount")),
        shared=[first, second],
    )


def delete_students(t: Tables, requests: DataFrame) -> ChangeResult:
    """Delete STUDENT accounts (seq, id) with their enrollments, group links, ledger rows, grades and bills.

    Other accounts are rejected.  Documents they uploaded stay, with
    uploaded_by cleared.
    """
    role = t.users.select("id", "role")
    checked = requests.join(role, "id", "left").withColumn("reason", first_reason(
        ("not_found", F.col("role").isNull()),
        ("not_student", F.col("role") != "STUDENT"),
    ))
    gone = checked.filter(F.col("reason").isNull()).select(F.col("id").alias("student_id")).distinct()
    return ChangeResult(
        tables=remove_students(t, gone),
        rejects=rejected(checked, F.col("reason")),
        report=lambda new: row_losses(t.as_dict(), new, cleared={"materials": "uploaded_by"}),
        shared=[gone],
    )


def remove_students(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """Tables without the given students (student_id) and everything that belongs to them."""
    def keep(df):
        return df.join(gone, "student_id", "left_anti")

    uploader = gone.select(F.col("student_id").alias("uploaded_by"), F.lit(True).alias("_gone"))
    mats = t.materials.select(*_cols("materials")).join(uploader, "uploaded_by", "left").select(
        *[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string")).otherwise(F.col("uploaded_by")).alias("uploaded_by")
          if c == "uploaded_by" else F.col(c) for c in _cols("materials")]
    )
    return {
        "users": t.users.join(gone.withColumnRenamed("student_id", "id"), "id", "left_anti").select(*_cols("users")),
        "class_enrollments": keep(t.class_enrollments).select(*_cols("class_enrollments")),
        "student_groups": keep(t.student_groups).select(*_cols("student_groups")),
        "tuition_payments": keep(t.tuition_payments).select(*_cols("tuition_payments")),
        "exam_grades": keep(t.exam_grades).select(*_cols("exam_grades")),
        "tuitions": keep(t.tuitions).select(*_cols("tuitions")),
        "materials": mats,
    }
