"""Declared schemas of the school tables.

Every table is read with one of these schemas and never with schema
inference.  Credential columns (password hashes or plain passwords) are not
part of any schema, so they are never read, stored or returned.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)
SCORE = DecimalType(5, 2)


def _s(*fields):
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


_STAMPS = (("created_at", TimestampType(), True), ("updated_at", TimestampType(), True))

SCHEMAS = {
    "users": _s(
        ("id", StringType(), False),
        ("email", StringType(), False),
        ("full_name", StringType(), False),
        ("role", StringType(), False),
        ("phone", StringType(), True),
        *_STAMPS,
    ),
    "classes": _s(
        ("id", StringType(), False),
        ("name", StringType(), False),
        ("fee", MONEY, True),
        ("subject_id", StringType(), True),
        ("start_date", DateType(), True),
        ("end_date", DateType(), True),
        ("schedule", StringType(), True),
        *_STAMPS,
    ),
    "class_groups": _s(
        ("id", StringType(), False),
        ("class_id", StringType(), False),
        ("name", StringType(), False),
        ("description", StringType(), True),
        *_STAMPS,
    ),
    "student_groups": _s(
        ("id", StringType(), False),
        ("student_id", StringType(), False),
        ("group_id", StringType(), False),
        ("joined_at", TimestampType(), True),
    ),
    "class_enrollments": _s(
        ("id", StringType(), False),
        ("student_id", StringType(), False),
        ("class_id", StringType(), False),
        ("enrolled_at", TimestampType(), True),
    ),
    "tuition_payments": _s(
        ("id", StringType(), False),
        ("student_id", StringType(), False),
        ("class_id", StringType(), True),
        ("amount", MONEY, False),
        ("payment_date", TimestampType(), True),
        ("status", StringType(), False),
        ("payment_method", StringType(), True),
        ("notes", StringType(), True),
        *_STAMPS,
    ),
    "tuition_batches": _s(
        ("id", StringType(), False),
        ("title", StringType(), False),
        ("class_id", StringType(), False),
        ("amount", MONEY, False),
        ("created_at", TimestampType(), True),
    ),
    "tuitions": _s(
        ("id", StringType(), False),
        ("batch_id", StringType(), False),
        ("student_id", StringType(), False),
        ("status", StringType(), False),
        ("paid_at", TimestampType(), True),
    ),
    "payment_events": _s(
        ("seq", LongType(), False),
        ("tuition_id", StringType(), False),
        ("action", StringType(), False),
        ("at", TimestampType(), False),
        ("received_at", TimestampType(), False),
    ),
    "exams": _s(
        ("id", StringType(), False),
        ("title", StringType(), False),
        ("date", DateType(), False),
        ("max_score", SCORE, True),
        ("class_ids", ArrayType(StringType(), True), False),
        *_STAMPS,
    ),
    "exam_grades": _s(
        ("id", StringType(), False),
        ("exam_id", StringType(), False),
        ("student_id", StringType(), False),
        ("score", SCORE, True),
        ("comment", StringType(), True),
        ("updated_at", TimestampType(), True),
    ),
    "materials": _s(
        ("id", StringType(), False),
        ("class_id", StringType(), True),
        ("group_id", StringType(), True),
        ("subject_id", StringType(), True),
        ("title", StringType(), False),
        ("description", StringType(), True),
        ("file_url", StringType(), True),
        ("file_type", StringType(), True),
        ("uploaded_by", StringType(), True),
        *_STAMPS,
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# The subject catalogue, which most jobs do without.
SUBJECTS = _s(("id", StringType(), False), ("name", StringType(), False), ("description", StringType(), True), *_STAMPS)

# Columns that hold secrets in the source database; they are never loaded.
CREDENTIAL_COLUMNS = ("password", "password_hash", "plain_password", "raw_password")

# Change requests that a job cannot apply are reported with this shape.
REJECTS = _s(("seq", LongType(), True), ("reason", StringType(), False))
