"""Small school tables built in the tests.

The seed school: one admin, three classes with two groups of three students
each, two PDF documents per class, one ledger row per student at the class
fee, one batch per class, and fifteen bills.  Student 19 is billed in the
second class but has no group or ledger row.  There are no enrollments and
no exams.  All names and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lophoc.sources.schemas import SCHEMAS
from lophoc.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def frame(spark, name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def uid(n):
    return f"u{n:02d}"


CLASSES = [("c10", "Hóa 10", Decimal("800000.00")), ("c11", "Hóa 11", Decimal("900000.00")), ("c12", "Hóa 12", Decimal("1200000.00"))]
PAID = {"c10": [], "c11": [7, 10, 19], "c12": [13, 16]}
UNPAID = {"c10": [5, 6], "c11": [8, 9, 11, 12], "c12": [14, 15, 17, 18]}


def seed_rows():
    users = [{"id": "admin", "email": "admin@example.com", "full_name": "Quản trị", "role": "ADMIN", "created_at": ts(0)}]
    for n in range(1, 20):
        users.append({"id": uid(n), "email": f"student{n}@example.com", "full_name": f"Học Sinh {n}", "role": "STUDENT",
                      "created_at": ts(n)})
    classes, groups, links, ledger, materials, batches, bills = [], [], [], [], [], [], []
    for ci, (cid, name, fee) in enumerate(CLASSES):
        classes.append({"id": cid, "name": name, "fee": fee, "subject_id": "s1", "schedule": f"Thứ {ci + 2} (18:00 - 19:30)",
                        "created_at": ts(100 + ci)})
        for k in range(2):
            gid = f"g{cid[1:]}{'ab'[k]}"
            groups.append({"id": gid, "class_id": cid, "name": f"Nhóm {k + 1}", "created_at": ts(200 + ci * 2 + k)})
            for j in range(3):
                n = ci * 6 + k * 3 + j + 1
                links.append({"id": f"l{n:02d}", "student_id": uid(n), "group_id": gid, "joined_at": ts(300 + n)})
                ledger.append({"id": f"p{n:02d}", "student_id": uid(n), "class_id": cid, "amount": fee, "payment_date": ts(400 + n),
                               "status": "PAID" if j == 0 else "PENDING", "created_at": ts(400 + n)})
        for k in range(2):
            materials.append({"id": f"m{cid[1:]}{k}", "class_id": cid, "title": f"Tài liệu {k + 1} {name}",
                              "file_url": f"/uploads/{cid}-{k}.pdf", "file_type": "application/pdf", "uploaded_by": "admin",
                              "created_at": ts(500 + ci * 2 + k)})
        bid = f"b{cid[1:]}"
        batches.append({"id": bid, "title": f"Học phí {name}", "class_id": cid, "amount": fee, "created_at": ts(600 + ci)})
        for n in PAID[cid]:
            bills.append({"id": f"t{cid[1:]}-{n:02d}", "batch_id": bid, "student_id": uid(n), "status": "paid", "paid_at": ts(700 + n)})
        for n in UNPAID[cid]:
            bills.append({"id": f"t{cid[1:]}-{n:02d}", "batch_id": bid, "student_id": uid(n), "status": "unpaid"})
    return {
        "users": users, "classes": classes, "class_groups": groups, "student_groups": links, "class_enrollments": [],
        "tuition_payments": ledger, "tuition_batches": batches, "tuitions": bills, "payment_events": [], "exams": [],
        "exam_grades": [], "materials": materials,
    }


def tables_from(spark, rows) -> Tables:
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def seed(spark) -> Tables:
    return tables_from(spark, seed_rows())
