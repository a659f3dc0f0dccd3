"""Runnable jobs: each takes a SparkSession and the folder holding the school
tables, and returns the report as a lazy DataFrame.

    jobs.batch_collection_report(spark, "s3://bucket/school/2025-07-31").show()
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lophoc.changes import save_change
from lophoc.changes.billing import collection_by_class
from lophoc.changes.billing import reconcile_tuitions as reconcile
from lophoc.changes.accounts import merge_duplicate_accounts as merge_accounts
from lophoc.changes.enrollment import backfill_enrollments
from lophoc.changes.references import repair_references as mend_references
from lophoc.changes.settlement import settle_bills_from_ledger as settle_bills
from lophoc.operators import billing, classes, cohorts, conflicts, dashboards, documents, grades, membership, payment_history, people, quality, receivables
from lophoc.plans.data_release import student_records, write_pseudonymised
from lophoc.plans.load_validate import load_and_validate_tables as validated_load
from lophoc.session import new_output_dir
from lophoc.sources.json_export import export_json, read_json
from lophoc.sources.tables import load_tables, read_subjects, table_path
from lophoc.streaming.payment_feed import current_bills, feed_rejects, live_report, start_live_report, start_payment_feed


# The day for which overdue bills are listed, unless a run gives its own.
REMINDER_DATE = dt.datetime(2025, 7, 31, tzinfo=dt.timezone.utc)


def batch_collection_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of an existing class: bills, and money expected, collected and outstanding."""
    return billing.batch_collection_report(load_tables(spark, root))


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row: students, classes, documents, and money billed as paid and as unpaid."""
    return dashboards.admin_dashboard(load_tables(spark, root))


def student_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per student: classes in the broadest sense, total billed and total owed (unpaid or partial)."""
    return dashboards.student_summary(load_tables(spark, root))


def student_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per student: avatar initial, class count and money totals with display labels."""
    return dashboards.student_dashboard(load_tables(spark, root))


def class_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch with its class, amount, creation time and number of bills."""
    return billing.class_batches(load_tables(spark, root))


def student_tuitions(spark: SparkSession, root: str) -> DataFrame:
    """Every bill of an existing batch with the batch's title, amount and date."""
    return billing.student_tuitions(load_tables(spark, root))


def batch_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every bill with the billed student's name, as stored, without reconciling."""
    return billing.batch_roster(load_tables(spark, root))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The newest batch of each class."""
    return billing.latest_batch(load_tables(spark, root))


def class_roster(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled students of every class with their unpaid bills across all classes."""
    return billing.class_roster(load_tables(spark, root))


def class_roster_labels(spark: SparkSession, root: str) -> DataFrame:
    """The class roster with a settled or 'N owed' label per student."""
    return billing.class_roster_labels(load_tables(spark, root))


def student_tuition_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every bill formatted for display: money, paid label, local dates."""
    return billing.student_tuition_statement(load_tables(spark, root))


def class_membership(spark: SparkSession, root: str) -> DataFrame:
    """All (student, class) pairs under each of the five membership rules."""
    return membership.class_membership_all(load_tables(spark, root))


def class_members(spark: SparkSession, root: str) -> DataFrame:
    """Each existing class with its distinct broad members as a sorted list."""
    return membership.class_members(load_tables(spark, root))


def class_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each existing class with its number of distinct broad members."""
    return membership.class_member_counts(load_tables(spark, root))


def class_collection_report(spark: SparkSession, root: str) -> DataFrame:
    """Per existing class: batches, bills, and money expected, collected and outstanding."""
    return collection_by_class(load_tables(spark, root))


def approx_class_student_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct students per class (HyperLogLog++, about 1% error)."""
    return membership.approx_class_student_counts(load_tables(spark, root))


def student_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each student's classes in the broadest sense with distinct classmate counts."""
    return classes.student_classes(load_tables(spark, root))


def dashboard_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each student's class cards with classmates counted from group links."""
    return classes.dashboard_classes(load_tables(spark, root))


def class_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every class with its groups, group count, grouped students and batch count."""
    return classes.class_overview(load_tables(spark, root))


def list_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes with their position, newest first."""
    return classes.list_classes(load_tables(spark, root))


def list_subjects(spark: SparkSession, root: str) -> DataFrame:
    """All subjects with their position, oldest first."""
    return cohorts.list_subjects(read_subjects(spark, root))


def subject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: classes, students, documents, money and the mean exam mark."""
    return cohorts.subject_report(load_tables(spark, root), read_subjects(spark, root))


def student_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per starting month and later month: students active and still with the school."""
    return cohorts.student_retention(load_tables(spark, root))


def weekly_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Each class under the weekday its schedule starts with, by start time."""
    return classes.weekly_timetable(load_tables(spark, root))


def parse_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every class schedule split into day, start and end, with the editor's fall-back."""
    return classes.parse_schedules(load_tables(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields of every account, without credentials."""
    return people.user_profiles(load_tables(spark, root))


def student_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every student with enrolled classes and number of unpaid bills."""
    return people.student_directory(load_tables(spark, root))


def document_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the name of its class."""
    return documents.document_catalog(load_tables(spark, root))


def student_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents each student may read through enrollments."""
    return documents.student_documents(load_tables(spark, root))


def student_materials(spark: SparkSession, root: str) -> DataFrame:
    """The materials each student sees through group links."""
    return documents.student_materials(load_tables(spark, root))


def document_class_facets(spark: SparkSession, root: str) -> DataFrame:
    """Per student, the enrolled classes that have documents."""
    return documents.document_class_facets(load_tables(spark, root))


def upload_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file checked against the upload rule on extensions."""
    return documents.upload_file_check(load_tables(spark, root))


def exam_gradebook(spark: SparkSession, root: str) -> DataFrame:
    """Every exam's roster with each student's grade."""
    return grades.exam_gradebook(load_tables(spark, root))


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Each student's exams from enrolled classes, with class names and colour bands."""
    return grades.student_transcript(load_tables(spark, root))


def class_exams(spark: SparkSession, root: str) -> DataFrame:
    """Each class's exams with every class that sits each exam."""
    return grades.class_exams(load_tables(spark, root))


def grade_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every grade with its ratio to the maximum and its colour band."""
    return grades.grade_bands(load_tables(spark, root))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored accounts and batches that break their form rules, with the first rule broken."""
    return quality.validate_records(load_tables(spark, root))


def data_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of the declared keys, references, NOT NULL, enums and lengths."""
    return quality.data_quality_audit(load_tables(spark, root))


def form_entry_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that their entry form would refuse today, with the first field it would refuse."""
    return quality.form_entry_check(load_tables(spark, root))


def validate_forms(spark: SparkSession, root: str) -> DataFrame:
    """Stored students, classes, groups, documents and exams that their form would not save again, with the first field at fault."""
    return quality.validate_forms(load_tables(spark, root))


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per enrolled student and class: marks, average, class average and rank."""
    return grades.report_cards(load_tables(spark, root))


def exam_results(spark: SparkSession, root: str) -> DataFrame:
    """Per exam and class: participation, mean, median and scores per band."""
    return grades.exam_results(load_tables(spark, root))


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Students enrolled in two classes whose weekly lessons overlap."""
    return conflicts.schedule_conflicts(load_tables(spark, root))


def receivables_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per class and month: money owed at the start, billed, collected and still owed."""
    return receivables.receivables_by_month(load_tables(spark, root))


def overdue_bills(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per class and student, the bills open for 30 days or more at `as_of`."""
    return receivables.overdue_bills(load_tables(spark, root), as_of or REMINDER_DATE)


def bill_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period of one status of every bill, from the payment feed."""
    return payment_history.bill_status_history(load_tables(spark, root))


def payment_feed_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how late payment actions arrive and how many arrive out of order."""
    return payment_history.payment_feed_lag(load_tables(spark, root))


# Jobs that write tables.  Each run writes to a new folder under the shared
# checkpoint folder and returns its result read back from what it wrote.


# enrolled_at of enrollments added by the backfill migration, unless a run gives its own.
BACKFILL_DATE = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def _stream_glob(path: str) -> str:
    """A glob matching exactly `path`: the file stream source needs a folder or a pattern."""
    return path[:-1] + f"[{path[-1]}]"


def reconcile_tuitions(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile every batch's bills with enrollments; returns the new bills table."""
    out = new_output_dir(spark, "reconcile_tuitions")
    save_change(spark, reconcile(load_tables(spark, root)), out)
    return spark.read.parquet(table_path(out, "tuitions"))


def enrollment_backfill(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Enroll every pair known from group links or the ledger; returns the new enrollments table."""
    as_of = as_of or BACKFILL_DATE
    out = new_output_dir(spark, "enrollment_backfill")
    save_change(spark, backfill_enrollments(load_tables(spark, root), as_of), out)
    return spark.read.parquet(table_path(out, "class_enrollments")).select("student_id", "class_id", "enrolled_at")


def load_and_validate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Check every table's schema and save a validated copy; returns rows per table."""
    return validated_load(spark, root, new_output_dir(spark, "load_and_validate_tables"))


def report_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the class overview as JSON lines keeping NULLs and []; returns it read back."""
    report = classes.class_overview(load_tables(spark, root))
    out = new_output_dir(spark, "report_json_export")
    export_json(report, out)
    return read_json(spark, out, report.schema)


def payment_feed_apply(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Apply the payment feed as a stream; returns the current bills table.

    `run` is the folder that keeps what the stream has read: a stopped job, or one
    with new events, goes on from there.  Without it, a new run starts.
    """
    t = load_tables(spark, root)
    run, out = run or new_output_dir(spark, "payment_feed"), new_output_dir(spark, "payment_feed_apply")
    for query in start_payment_feed(spark, _stream_glob(table_path(root, "payment_events")), t.tuitions, run):
        query.awaitTermination()
    current_bills(spark, run, t.tuitions).write.parquet(table_path(out, "tuitions"))
    feed_rejects(spark, run).write.parquet(table_path(out, "_rejects"))
    return spark.read.parquet(table_path(out, "tuitions"))


def live_collection_report(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Keep the collection report current while the feed streams; returns the final report.

    `run` is the folder to go on from, as in `payment_feed_apply`.
    """
    t = load_tables(spark, root)
    run = run or new_output_dir(spark, "live_collection")
    start_live_report(spark, _stream_glob(table_path(root, "payment_events")), t.tuitions, t.tuition_batches, t.classes, run).awaitTermination()
    return live_report(spark, run)


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge student accounts with equal e-mails; writes the changed tables and returns what was removed or moved."""
    return save_change(spark, merge_accounts(load_tables(spark, root)), new_output_dir(spark, "merge_duplicate_accounts"))


def repair_references(spark: SparkSession, root: str) -> DataFrame:
    """Remove or clear references that name no row; writes the tables and a quarantine and returns every affected row."""
    result = mend_references(load_tables(spark, root), read_subjects(spark, root))
    return save_change(spark, result, new_output_dir(spark, "repair_references"))


def settle_bills_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Pay open bills with money from the older ledger; writes and returns the new bills, with what each took."""
    path = table_path(new_output_dir(spark, "settle_bills_from_ledger"), "tuitions")
    bills = settle_bills(load_tables(spark, root))
    bills.write.parquet(path)
    return spark.read.schema(bills.schema).parquet(path)


def student_records_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON record per student with all that the school holds about them; returns it read back."""
    records, out = student_records(load_tables(spark, root)), new_output_dir(spark, "student_records_export")
    export_json(records, out)
    return read_json(spark, out, records.schema)


def pseudonymised_copy(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """Write a copy of all tables without personal data; returns each row that can name a person, with the person's key."""
    return write_pseudonymised(load_tables(spark, root), read_subjects(spark, root), secret, new_output_dir(spark, "pseudonymised_copy"))
