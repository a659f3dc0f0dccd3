"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "users", "classes", "class_groups", "student_groups", "class_enrollments", "tuition_payments",
    "tuition_batches", "tuitions", "payment_events", "exams", "exam_grades", "materials", "subjects",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else
                               [y.asDict(recursive=True) if hasattr(y, "asDict") else y for y in x] if isinstance(x, list) else x)
                         for x in r))
    return out


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, con, sql, columns=None):
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    a = sorted(rows_of_spark(spark_df), key=_key)
    b = sorted(rows_of_duck(con, sql), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
