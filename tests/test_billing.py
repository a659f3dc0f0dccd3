import pytest

from conftest import sf_dir
from compare import assert_same, duck
from lophoc.operators import billing


@pytest.fixture(scope="module")
def con():
    return duck(sf_dir("0.01"))


@pytest.mark.parametrize(
    "fn,sql",
    [
        (billing.batch_collection_report, billing.BATCH_COLLECTION_REPORT_SQL),
        (billing.student_tuitions, billing.STUDENT_TUITIONS_SQL),
        (billing.batch_roster, billing.BATCH_ROSTER_SQL),
        (billing.latest_batch, billing.LATEST_BATCH_SQL),
    ],
)
def test_matches_sql(tables01, con, fn, sql):
    assert_same(fn(tables01), con, sql)
