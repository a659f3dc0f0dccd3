"""Deleting classes with everything the school's delete rules remove or clear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.changes import ChangeResult, no_rejects, row_losses, save_change
from lophoc.changes.people import remove_students
from lophoc.operators.spread import spread_join
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables


def _cols(name):
    return [f.name for f in SCHEMAS[name].fields]


def delete_classes(t: Tables, class_ids: DataFrame) -> ChangeResult:
    """Delete classes (class_id) in the order the school's rules apply:

    1. their documents and those of their groups stay, with class_id and group_id cleared;
    2. their batches and those batches' bills are removed;
    3. STUDENT users whose every enrollment is in a deleted class are
       removed with all that belongs to them (see `remove_students`);
    4. enrollments in the deleted classes are removed;
    5. the classes, their groups and those groups' links are removed, and the
       ids leave every exam's class list;
    6. remaining ledger rows of the deleted classes get a NULL class.

    Deleting a set at once equals deleting the classes one at a time.
    """
    gone = class_ids.select("class_id")
    gone_flag = gone.distinct().withColumn("_gone", F.lit(True))
    groups_gone = t.class_groups.join(gone, "class_id", "left_semi").select(F.col("id").alias("group_id"))

    # 1: documents of the classes or of their groups keep their row without class and group.
    group_flag = groups_gone.distinct().withColumn("_group_gone", F.lit(True))
    mats = spread_join(t.materials.select(*_cols("materials")), gone_flag, "class_id", by="id", how="left")
    mats = spread_join(mats, group_flag, "group_id", by="id", how="left")
    cleared = F.col("_gone").isNotNull() | F.col("_group_gone").isNotNull()
    mats = mats.select(*[F.when(~cleared, F.col(c)).alias(c) if c in ("class_id", "group_id") else F.col(c) for c in _cols("materials")])

    # 2: batches of the classes and their bills.
    batches_gone = t.tuition_batches.join(gone, "class_id", "left_semi").select(F.col("id").alias("batch_id"))
    batches = t.tuition_batches.join(gone, "class_id", "left_anti")
    bills = t.tuitions.join(batches_gone, "batch_id", "left_anti")

    # 3: students enrolled only in deleted classes.
    flagged = spread_join(t.class_enrollments.select("student_id", "class_id"), gone_flag, "class_id", how="left")
    only_here = flagged.groupBy("student_id").agg(
        F.count_if(F.col("_gone").isNull()).alias("_outside"), F.count_if(F.col("_gone").isNotNull()).alias("_inside")
    ).filter((F.col("_outside") == 0) & (F.col("_inside") > 0)).select("student_id")
    victims = only_here.join(
        t.users.filter(F.col("role") == "STUDENT").select(F.col("id").alias("student_id")), "student_id", "left_semi"
    )
    partial = t.with_tables(materials=mats, tuition_batches=batches, tuitions=bills)
    after = remove_students(partial, victims)

    # 4 and 5.
    enrollments = after["class_enrollments"].join(gone, "class_id", "left_anti")
    classes = t.classes.join(gone.withColumnRenamed("class_id", "id"), "id", "left_anti")
    groups = t.class_groups.join(gone, "class_id", "left_anti")
    links = after["student_groups"].join(groups_gone, "group_id", "left_anti")
    exams = _drop_class_ids(t.exams, gone)

    # 6: remaining ledger rows of the classes lose their class.
    ledger = spread_join(after["tuition_payments"], gone_flag, "class_id", by="id", how="left").select(
        *[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string")).otherwise(F.col("class_id")).alias("class_id")
          if c == "class_id" else F.col(c) for c in _cols("tuition_payments")]
    )
    new = {
        "users": after["users"],
        "classes": classes.select(*_cols("classes")),
        "class_groups": groups.select(*_cols("class_groups")),
        "student_groups": links.select(*_cols("student_groups")),
        "class_enrollments": enrollments.select(*_cols("class_enrollments")),
        "tuition_payments": ledger,
        "tuition_batches": batches.select(*_cols("tuition_batches")),
        "tuitions": after["tuitions"].select(*_cols("tuitions")),
        "exams": exams,
        "exam_grades": after["exam_grades"],
        "materials": after["materials"].select(*_cols("materials")),
    }
    return ChangeResult(
        tables=new, rejects=no_rejects(t.users.sparkSession), report=lambda after: cascade_counts(t, gone, victims, after), shared=[victims]
    )


def class_deletion_cascade(spark, t: Tables, class_ids: DataFrame, out_dir: str) -> DataFrame:
    """Delete the classes, write every table under `out_dir`, and return
    (table_name, removed, changed) per table."""
    return save_change(spark, delete_classes(t, class_ids), out_dir).select("table_name", "removed", "changed")


def _drop_class_ids(exams: DataFrame, gone: DataFrame) -> DataFrame:
    """Exams with the deleted class ids removed from their lists, keeping order and repeats of the rest.

    The lists are exploded with their positions, the deleted ids removed by
    an anti join, and each list rebuilt in position order; exams whose list
    holds no deleted id are passed through untouched.
    """
    cols = _cols("exams")
    links = exams.select("id", F.posexplode("class_ids").alias("pos", "class_id"))
    hit_ids = links.join(gone, "class_id", "left_semi").select("id").distinct()
    touched = exams.join(hit_ids, "id", "left_semi")
    untouched = exams.join(hit_ids, "id", "left_anti").select(*cols)
    kept = links.join(hit_ids, "id", "left_semi").join(gone, "class_id", "left_anti")
    rebuilt = kept.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "class_id"))), lambda s: s["class_id"]).alias("_new")
    )
    fixed = touched.join(rebuilt, "id", "left").select(
        *[F.coalesce(F.col("_new"), F.array().cast("array<string>")).alias("class_ids") if c == "class_ids" else F.col(c)
          for c in cols]
    )
    return untouched.unionByName(fixed)


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(F.col(key).alias(f"_{name}_key")).distinct().withColumn(f"_{name}", F.lit(True))


def _count_table(name: str, df: DataFrame, removed, changed=None) -> DataFrame:
    changed = F.lit(False) if changed is None else changed
    return df.agg(
        F.count_if(F.coalesce(removed, F.lit(False))).cast("bigint").alias("removed"),
        F.count_if(~F.coalesce(removed, F.lit(False)) & F.coalesce(changed, F.lit(False))).cast("bigint").alias("changed"),
    ).select(F.lit(name).alias("table_name"), "removed", "changed")


def cascade_counts(t: Tables, class_ids: DataFrame, victims: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, removed, changed) of a class deletion, given the tables it left.

    Tables that only lose rows are counted before and after.  Exams, ledger
    rows and documents may also change, so these are joined with the small
    sets of deleted classes, their groups and the removed students.
    """
    dc = _flag(class_ids, "class_id", "dc")
    dg = _flag(t.class_groups.join(class_ids, "class_id", "left_semi"), "id", "dg")
    vs = _flag(victims, "student_id", "victim")

    def flags(df, **joins):
        for col, (flag, name) in joins.items():
            flag = flag.withColumnRenamed(f"_{name}_key", col)
            # A student has few rows in any table; a class or group may have a large share of them.
            df = df.join(flag, col, "left") if name == "victim" else spread_join(df, flag, col, by="id", how="left")
        return df

    def on(name):
        return F.col(f"_{name}").isNotNull()

    exams_hit = t.exams.select("id", F.explode(F.array_distinct("class_ids")).alias("class_id")).join(
        class_ids.select("class_id"), "class_id", "left_semi").select("id").distinct().withColumn("_hit", F.lit(True))
    ledger = flags(t.tuition_payments, student_id=(vs, "victim"), class_id=(dc, "dc"))
    mats = flags(t.materials, class_id=(dc, "dc"), group_id=(dg, "dg"), uploaded_by=(vs, "victim"))
    changed = {
        "exams": _count_table("exams", t.exams.join(exams_hit, "id", "left"), F.lit(False), F.col("_hit").isNotNull()),
        "tuition_payments": _count_table("tuition_payments", ledger, on("victim"), on("dc")),
        "materials": _count_table("materials", mats, F.lit(False), on("dc") | on("dg") | on("victim")),
    }
    out = row_losses(t.as_dict(), {name: df for name, df in after.items() if name not in changed})
    for part in changed.values():
        out = out.unionByName(part)
    return out
