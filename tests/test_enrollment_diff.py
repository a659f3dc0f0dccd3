"""Replaced class lists when Spark changes its joins while the query runs."""

from fixtures import frame, tables_from
from lophoc.operators.membership import enrollment_diff, grouped_pairs
from lophoc.sources.tables import read_table, write_tables


def test_class_lists_may_be_a_union(spark, tmp_path):
    rows = {
        "class_groups": [{"id": f"g{i}", "class_id": f"c{i}", "name": "G"} for i in range(600)],
        "student_groups": [{"id": f"l{i}", "student_id": f"u{i}", "group_id": f"g{i}"} for i in range(600)],
        "class_enrollments": [{"id": f"e{i}", "student_id": f"u{i}", "class_id": f"c{i - i % 2}"} for i in range(1200)],
    }
    write_tables({name: frame(spark, name, some).coalesce(1) for name, some in rows.items()}, str(tmp_path / "school"))
    t = tables_from(spark, {}).with_tables(**{name: read_table(spark, str(tmp_path / "school"), name) for name in rows})
    expected = {(f"u{i}", f"c{i}", "add") for i in range(1, 600, 2)} | {(f"u{i}", f"c{i - 1}", "remove") for i in range(1, 600, 2)}
    expected |= {(f"u{i}", f"c{i - i % 2}", "remove") for i in range(600, 1200)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for broadcast_below in ("2k", "5k"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
            listed = t.class_enrollments.select("student_id").distinct()
            wanted = grouped_pairs(t).join(listed, "student_id", "left_semi")
            found = enrollment_diff(t, wanted.unionByName(listed.selectExpr("student_id", "CAST(NULL AS STRING) AS class_id"))).collect()
            assert sorted(map(tuple, found)) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
