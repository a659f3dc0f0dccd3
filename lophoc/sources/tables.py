"""Typed scans and writers of the school tables.

`load_tables` reads each table from `<root>/<name>.parquet` with its declared
schema, so only declared columns are ever read (a credential column in the
file is pruned at the scan) and Catalyst can push filters and projections
into the Parquet reader.  `write_tables` saves tables that a change job
produced to a new folder; the input folder is never overwritten, which keeps
every job retryable.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lophoc.sources.schemas import SCHEMAS, SUBJECTS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    """The bundle of school tables, one DataFrame each."""

    users: DataFrame
    classes: DataFrame
    class_groups: DataFrame
    student_groups: DataFrame
    class_enrollments: DataFrame
    tuition_payments: DataFrame
    tuition_batches: DataFrame
    tuitions: DataFrame
    payment_events: DataFrame
    exams: DataFrame
    exam_grades: DataFrame
    materials: DataFrame

    def with_tables(self, **changed: DataFrame) -> "Tables":
        """A new bundle in which the named tables are replaced."""
        return replace(self, **changed)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Lazy typed scans of every school table under `root`."""
    return Tables(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


def read_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The subject catalogue with its declared schema."""
    return spark.read.schema(SUBJECTS).parquet(table_path(root, "subjects"))


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table as Parquet to `<root>/<name>.parquet`.

    `root` must be a new folder: the job fails rather than replace existing
    data, so a table is never overwritten while it is being read.  School
    tables are written with exactly their declared columns, in order.
    """
    for name, df in tables.items():
        if name in SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        df.write.mode("errorifexists").parquet(table_path(root, name))


def reload_tables(spark: SparkSession, tables: Tables, root: str, names) -> Tables:
    """Replace `names` in the bundle by fresh scans of what was written to `root`.

    Reading back what a job wrote cuts the lineage of long chains of change
    jobs, so that a lost executor recomputes from the written files and not
    from the start of the chain.
    """
    return tables.with_tables(**{n: read_table(spark, root, n) for n in names})
