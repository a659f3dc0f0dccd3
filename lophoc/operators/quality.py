"""Data quality: form entry rules and the declared database constraints.

`validate_records` applies the entry rules of the account and billing
forms to stored rows.  `data_quality_audit` turns the database's keys,
uniqueness, references, NOT NULL, allowed-value and length rules into one
report of breaches.  Row-level rules of a table are evaluated in a single
scan of that table; key and reference rules aggregate each column first
and then anti-join, so hot keys are reduced map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lophoc.functions.rules import email_ok
from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

REPORT_COLUMNS = ("table_name", "rule", "column_name", "key", "n")


def _first_failure(rules):
    out = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        out = F.when(F.coalesce(broken, F.lit(True)), F.lit(name)).otherwise(out)
    return out


def user_rule_failure():
    """First broken profile rule of a users row: 'full_name', 'email', 'phone' or NULL."""
    name_len = F.length("full_name")
    phone = F.col("phone")
    return _first_failure([
        ("full_name", ~((name_len >= 2) & (name_len <= 255))),
        ("email", ~email_ok("email")),
        ("phone", ~(phone.isNull() | (phone == "") | (F.length(phone) <= 20))),
    ])


def batch_rule_failure():
    """First broken batch-form rule: 'title', 'class_id', 'amount' or NULL; a negative amount passes."""
    return _first_failure([
        ("title", F.col("title").isNull() | (F.col("title") == "")),
        ("class_id", F.col("class_id").isNull()),
        ("amount", F.col("amount").isNull() | (F.col("amount") == 0)),
    ])


def validate_records(t: Tables) -> DataFrame:
    """One row per stored account or batch that breaks its form's rules, with the first rule broken."""
    users = t.users.select(F.lit("users").alias("table_name"), "id", user_rule_failure().alias("reason"))
    batches = t.tuition_batches.select(
        F.lit("tuition_batches").alias("table_name"), "id", batch_rule_failure().alias("reason")
    )
    return users.unionByName(batches).filter(F.col("reason").isNotNull())


# Allowed values (case-sensitive) of the enumerated columns.
ENUMS = {
    ("users", "role"): ("ADMIN", "STUDENT"),
    ("tuition_payments", "status"): ("PENDING", "PAID", "FAILED", "REFUNDED"),
    ("tuitions", "status"): ("unpaid", "paid", "partial"),
}

# Longest allowed text, in characters.
LENGTHS = {
    ("users", "email"): 255,
    ("users", "full_name"): 255,
    ("users", "phone"): 20,
    ("classes", "name"): 255,
    ("class_groups", "name"): 255,
    ("tuition_batches", "title"): 255,
    ("exams", "title"): 255,
    ("materials", "title"): 255,
    ("materials", "file_url"): 1024,
    ("tuition_payments", "payment_method"): 100,
}

# Unique columns and column pairs besides each table's id.
UNIQUE = {
    "users": [("email",)],
    "class_enrollments": [("student_id", "class_id")],
    "student_groups": [("student_id", "group_id")],
    "tuitions": [("batch_id", "student_id")],
    "exam_grades": [("exam_id", "student_id")],
}

# Reference columns and the table whose id they name.
REFERENCES = {
    "class_groups": [("class_id", "classes")],
    "student_groups": [("student_id", "users"), ("group_id", "class_groups")],
    "class_enrollments": [("student_id", "users"), ("class_id", "classes")],
    "tuition_payments": [("student_id", "users"), ("class_id", "classes")],
    "tuition_batches": [("class_id", "classes")],
    "tuitions": [("batch_id", "tuition_batches"), ("student_id", "users")],
    "exams": [("class_ids", "classes")],
    "exam_grades": [("exam_id", "exams"), ("student_id", "users")],
    "materials": [("class_id", "classes"), ("group_id", "class_groups"), ("uploaded_by", "users")],
}

AUDITED = (
    "users", "classes", "class_groups", "student_groups", "class_enrollments", "tuition_payments",
    "tuition_batches", "tuitions", "exams", "exam_grades", "materials",
)


def _finding(rule: str, column: str, key, target: str | None = None):
    return F.struct(
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), key.cast("string").alias("key"),
        F.lit(target).cast("string").alias("target"),
    )


def _candidates(name: str, df: DataFrame) -> DataFrame:
    """Every possible finding of one table from a single scan: (rule, column_name, key, target).

    Row rules give the row id when broken; every id and unique value gives a
    duplicate candidate; every non-NULL reference gives an orphan candidate
    naming its target table.  Counting happens later, once for all tables.
    """
    items = []
    for field in SCHEMAS[name].fields:
        if not field.nullable:
            items.append(F.when(F.col(field.name).isNull(), _finding("not_null", field.name, F.col("id"))))
    for (table, column), allowed in ENUMS.items():
        if table == name:
            bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
            items.append(F.when(bad, _finding("enum", column, F.col("id"))))
    for (table, column), limit in LENGTHS.items():
        if table == name:
            items.append(F.when(F.length(column) > limit, _finding("length", column, F.col("id"))))
    for cols in [("id",), *UNIQUE.get(name, [])]:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        key = F.concat_ws("|", *[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])
        items.append(F.when(present, _finding("duplicate", "|".join(cols), key)))
    for column, target in REFERENCES.get(name, []):
        if column != "class_ids":
            items.append(F.when(F.col(column).isNotNull(), _finding("orphan", column, F.col(column), target)))
    rows = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f")).select("f.*")
    if any(column == "class_ids" for column, _ in REFERENCES.get(name, [])):
        listed = df.select(F.explode(F.array_distinct("class_ids")).alias("key")).filter(F.col("key").isNotNull())
        rows = rows.unionByName(listed.select(
            F.lit("orphan").alias("rule"), F.lit("class_ids").alias("column_name"), "key", F.lit("classes").alias("target")))
    return rows.select(F.lit(name).alias("table_name"), "*")


def data_quality_audit(t: Tables) -> DataFrame:
    """Every breach of the declared keys, uniqueness, references, NOT NULL, enums and lengths.

    One row per (table_name, rule, column_name, key): for 'duplicate' the
    repeated value (pair parts joined by '|') and its count; for 'orphan'
    the missing id and the number of referring rows; for the row rules the
    row id and 1.  No breach, no row.

    Each table is scanned once; all candidates are counted in one partial
    aggregation, and references are checked with one join against the ids
    of every referenced table.
    """
    tables = t.as_dict()
    candidates = reduce(DataFrame.unionByName, [_candidates(name, tables[name]) for name in AUDITED])
    counts = candidates.groupBy("table_name", "rule", "column_name", "key", "target").agg(F.count("*").alias("n"))
    counts = counts.filter((F.col("rule") != "duplicate") | (F.col("n") > 1))
    targets = sorted({target for refs in REFERENCES.values() for _, target in refs})
    known = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("target"), F.col("id").alias("key"), F.lit(True).alias("_known"))
        for name in targets
    ]).distinct()
    checked = counts.join(known, ["target", "key"], "left")
    keep = (F.col("rule") != "orphan") | F.col("_known").isNull()
    # Row rules speak of one row; only values and references are counted.
    n = F.when(F.col("rule").isin("not_null", "enum", "length"), F.lit(1)).otherwise(F.col("n")).cast("bigint")
    return checked.filter(keep).withColumn("n", n).select(*REPORT_COLUMNS)


def _email_ok_sql(col: str) -> str:
    from lophoc.functions.rules import REGISTERED_TLDS

    tlds = ", ".join(f"'{x}'" for x in REGISTERED_TLDS)
    return (f"coalesce(regexp_matches({col}, '^[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)*$') "
            f"AND lower(regexp_extract({col}, '([^.@]*)$', 1)) IN ({tlds}), false)")


VALIDATE_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT 'users' AS table_name, id, CASE
      WHEN full_name IS NULL OR NOT (length(full_name) BETWEEN 2 AND 255) THEN 'full_name'
      WHEN NOT {_email_ok_sql('email')} THEN 'email'
      WHEN NOT (phone IS NULL OR phone = '' OR length(phone) <= 20) THEN 'phone' END AS reason
  FROM users
  UNION ALL
  SELECT 'tuition_batches', id, CASE
      WHEN title IS NULL OR title = '' THEN 'title'
      WHEN class_id IS NULL THEN 'class_id'
      WHEN amount IS NULL OR amount = 0 THEN 'amount' END
  FROM tuition_batches
) WHERE reason IS NOT NULL
"""


def _audit_sql() -> str:
    parts = []
    for name in AUDITED:
        for field in SCHEMAS[name].fields:
            if not field.nullable:
                parts.append(f"SELECT '{name}', 'not_null', '{field.name}', id, 1 FROM {name} WHERE {field.name} IS NULL GROUP BY id")
        for (table, column), allowed in ENUMS.items():
            if table == name:
                vals = ", ".join(f"'{v}'" for v in allowed)
                parts.append(f"SELECT '{name}', 'enum', '{column}', id, 1 FROM {name} "
                             f"WHERE {column} IS NOT NULL AND {column} NOT IN ({vals}) GROUP BY id")
        for (table, column), limit in LENGTHS.items():
            if table == name:
                parts.append(f"SELECT '{name}', 'length', '{column}', id, 1 FROM {name} WHERE length({column}) > {limit} GROUP BY id")
        for cols in [("id",), *UNIQUE.get(name, [])]:
            key = " || '|' || ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{name}', 'duplicate', '{'|'.join(cols)}', {key}, count(*) FROM {name} WHERE {nn} "
                         f"GROUP BY {key} HAVING count(*) > 1")
        for column, target in REFERENCES.get(name, []):
            if column == "class_ids":
                parts.append(f"SELECT '{name}', 'orphan', 'class_ids', c, count(*) FROM (SELECT DISTINCT id, unnest(class_ids) AS c FROM {name}) "
                             f"WHERE c IS NOT NULL AND c NOT IN (SELECT id FROM {target}) GROUP BY c")
            else:
                parts.append(f"SELECT '{name}', 'orphan', '{column}', {column}, count(*) FROM {name} "
                             f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target}) GROUP BY {column}")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, col3 AS key, col4::BIGINT AS n FROM (VALUES (NULL, NULL, NULL, NULL, 0)) v(col0, col1, col2, col3, col4) WHERE false UNION ALL {body}"


DATA_QUALITY_AUDIT_SQL = _audit_sql()


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def _name_len_bad(c: str):
    return ~((F.length(c) >= 2) & (F.length(c) <= 255))


def _phone_bad(c: str = "phone"):
    return F.coalesce(F.length(c) > 20, F.lit(False))


def _no_items(c: str):
    return F.coalesce(F.size(c) < 1, F.lit(True))


FORMS = ("registration", "new_student", "student_update", "profile", "class", "group", "material", "document", "batch", "exam")
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"


def form_rules(kind: str, uuid_ids: bool = False) -> list:
    """The entry rules of one form (see FORMS), in order, as (field, broken) pairs.

    Required strings must not be empty; optional fields are only checked when
    given.  With `uuid_ids`, the class chosen at registration must be a UUID.
    """
    no_class = _blank("class_id") | ~F.col("class_id").rlike(UUID) if uuid_ids else _blank("class_id")
    rules = {
        "registration": lambda: [
            ("email", ~email_ok("email")),
            ("full_name", _blank("full_name") | _name_len_bad("full_name")),
            ("phone", _phone_bad()),
            ("class_id", no_class),
        ],
        "new_student": lambda: [
            ("full_name", _blank("full_name")),
            ("email", ~email_ok("email")),
            ("class_ids", _no_items("class_ids")),
        ],
        "student_update": lambda: [
            ("full_name", _blank("full_name")),
            ("class_ids", _no_items("class_ids")),
        ],
        "profile": lambda: [
            ("full_name", F.col("full_name").isNotNull() & _name_len_bad("full_name")),
            ("email", F.col("email").isNotNull() & ~email_ok("email")),
            ("phone", _phone_bad()),
        ],
        "class": lambda: [
            ("name", _blank("name")),
            ("fee", F.coalesce(F.col("fee") < 0, F.lit(False))),
        ],
        "group": lambda: [
            ("class_id", _blank("class_id")),
            ("name", _blank("name")),
        ],
        "material": lambda: [
            ("title", _blank("title")),
            ("file", F.col("file_path").isNull()),
        ],
        "document": lambda: [
            ("title", _blank("title")),
        ],
        "batch": lambda: [
            ("title", _blank("title")),
            ("class_id", _blank("class_id")),
            ("amount", F.col("amount").isNull() | (F.col("amount") == 0)),
        ],
        "exam": lambda: [
            ("title", _blank("title")),
            ("date", F.col("date").isNull()),
            ("class_ids", _no_items("class_ids")),
        ],
    }
    if kind not in rules:
        raise ValueError(f"unknown form {kind!r}; expected one of {sorted(rules)}")
    return rules[kind]()


def validate_form(df: DataFrame, kind: str, uuid_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects): rows passing every rule of the form, and the others with the first broken field as `reason`."""
    checked = df.withColumn("reason", _first_failure(form_rules(kind, uuid_ids)))
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def form_entry_check(t: Tables) -> DataFrame:
    """(form, id, reason) of every stored row that its form would refuse if it were entered again today.

    Accounts go through the profile form, students also through the three forms
    that ask for classes, with the classes they are enrolled in.  Documents go
    through both document forms; the material form also asks for a file.
    """
    enrolled = t.class_enrollments.groupBy(F.col("student_id").alias("id")).agg(
        F.collect_set("class_id").alias("class_ids"), F.min("class_id").alias("class_id")
    )
    pupils = t.users.filter(F.col("role") == "STUDENT").join(enrolled, "id", "left")
    entries = {
        "registration": pupils, "new_student": pupils, "student_update": pupils, "profile": t.users, "class": t.classes,
        "group": t.class_groups, "material": t.materials.withColumn("file_path", F.col("file_url")), "document": t.materials,
        "batch": t.tuition_batches, "exam": t.exams,
    }
    refused = [validate_form(entries[form], form)[1].select(F.lit(form).alias("form"), "id", "reason") for form in FORMS]
    return reduce(DataFrame.unionByName, refused)


def _empty(c: str):
    return F.coalesce(F.col(c) == "", F.lit(True))


def _not_uuid(c: str):
    return ~F.coalesce(F.col(c).rlike(UUID_ONLY), F.lit(False))


def _given_but_not_uuid(c: str):
    return ~_empty(c) & _not_uuid(c)


UUID_ONLY = UUID[:-1] + r"\z"


def validate_forms(t: Tables) -> DataFrame:
    """(form, id, reason) of every stored student, class, group, document and exam that its form would not save again.

    reason is the first field at fault, in the order of the form.  White space alone is not empty.  Ids must be
    UUIDs where the form picks a class, group or subject, whether or not the row they name exists.  Documents of a
    group go through the material form, which asks for a file; all others through the document form.
    """
    enrolled = t.class_enrollments.select(F.col("student_id").alias("id"), F.lit(True).alias("enrolled")).distinct()
    grouped = ~_empty("group_id")
    forms = [
        ("student", t.users.filter("role = 'STUDENT'").join(enrolled, "id", "left"), [("full_name", _empty("full_name")), ("class_ids", F.col("enrolled").isNull())]),
        ("class", t.classes, [("name", _empty("name")), ("fee", F.coalesce(F.col("fee") < 0, F.lit(False))), ("subject_id", _given_but_not_uuid("subject_id"))]),
        ("group", t.class_groups, [("class_id", _not_uuid("class_id")), ("name", _empty("name"))]),
        ("material", t.materials.filter(grouped), [("file", F.col("file_url").isNull()), ("title", _empty("title")), *((c, _given_but_not_uuid(c)) for c in ("class_id", "group_id", "subject_id"))]),
        ("document", t.materials.filter(~grouped), [("title", _empty("title"))]),
        ("exam", t.exams, [("class_ids", F.coalesce(F.size("class_ids") == 0, F.lit(False))), ("title", _empty("title"))]),
    ]
    failures = [rows.select(F.lit(form).alias("form"), "id", _first_failure(rules).alias("reason")).filter("reason IS NOT NULL") for form, rows, rules in forms]
    return reduce(DataFrame.unionByName, failures)


_UUID_SQL = "regexp_full_match({}, '[0-9A-Fa-f]{{8}}(-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}')"


def _other_sql(column: str) -> str:
    return f"WHEN {column} <> '' AND NOT {_UUID_SQL.format(column)} THEN '{column}'"


VALIDATE_FORMS_SQL = f"""
SELECT * FROM (
  SELECT 'student' AS form, id, CASE WHEN full_name = '' THEN 'full_name' WHEN id NOT IN (SELECT student_id FROM class_enrollments) THEN 'class_ids' END AS reason
  FROM users WHERE role = 'STUDENT'
  UNION ALL SELECT 'class', id, CASE WHEN name = '' THEN 'name' WHEN fee < 0 THEN 'fee' {_other_sql("subject_id")} END FROM classes
  UNION ALL SELECT 'group', id, CASE WHEN NOT {_UUID_SQL.format("class_id")} THEN 'class_id' WHEN name = '' THEN 'name' END FROM class_groups
  UNION ALL SELECT 'material', id, CASE WHEN file_url IS NULL THEN 'file' WHEN title = '' THEN 'title' {_other_sql("class_id")} {_other_sql("group_id")} {_other_sql("subject_id")} END
  FROM materials WHERE group_id <> ''
  UNION ALL SELECT 'document', id, CASE WHEN title = '' THEN 'title' END FROM materials WHERE coalesce(group_id, '') = ''
  UNION ALL SELECT 'exam', id, CASE WHEN len(class_ids) = 0 THEN 'class_ids' WHEN title = '' THEN 'title' END FROM exams)
WHERE reason IS NOT NULL
"""
