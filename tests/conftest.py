import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vitrine-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Each test session writes its tables to a folder of its own.
    session.conf.set("spark.vitrine.warehouse.dir", tempfile.mkdtemp(prefix="vitrine-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def store(spark):
    from vitrine.sources.tables import TableStore

    return TableStore(spark, tempfile.mkdtemp(prefix="vitrine-store-"))
