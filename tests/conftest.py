import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import DEFAULT_CONF


def _builder(extra=None):
    b = SparkSession.builder.master("local[8]").appName("tallyhouse-tests")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false", **(extra or {})}
    for k, v in conf.items():
        b = b.config(k, v)
    return b


@pytest.fixture(scope="session")
def spark():
    session = _builder().getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no shared folder: a scratch folder for this test run.
        session.stop()
        session = _builder({"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tallyhouse-tests-")}).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark):
    from tallyhouse.catalog import SummaryStore
    from tallyhouse.session import workspace

    return SummaryStore(spark, workspace(spark, "test-store"))
