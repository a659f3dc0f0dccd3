import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    """Folder of one scale ('0.01'), or of the small copy with odd rows ('odd')."""
    return os.path.join(data_root(), "odd" if sf == "odd" else f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("lophoc-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    # Tests run without a cluster, so the shared folder is a local one of their own.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lophoc-tests-"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables01(spark):
    from lophoc import load_tables

    return load_tables(spark, sf_dir("0.01"))
