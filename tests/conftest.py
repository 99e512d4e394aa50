import os
import time

import pytest
from pyspark.sql import functions as F

from shelfmark import build_session
from shelfmark.functions import checksums
from shelfmark.sinks.tables import Output
from tests import odd_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark returns timestamps to Python in the local time zone, and the expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, so the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the directory of a small handwritten catalog of edge-case rows."""
    return odd_catalog.write(
        tmp_path_factory.mktemp("odd_catalog"), odd_catalog.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the directory of a catalog whose tables are empty."""
    return odd_catalog.write(tmp_path_factory.mktemp("empty_catalog"), {})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a generated catalog with a few thousand files and requests."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def files_hashed(spark, monkeypatch):
    """Return an accumulator that counts the files hashed for checksum verification."""
    hash_count = spark.sparkContext.accumulator(0)
    original_checksum = checksums.checksum

    @F.udf("boolean")
    def increment_count(_content):
        hash_count.add(1)
        return True

    def counting_checksum(content, *args):
        return F.when(increment_count(content), original_checksum(content, *args))

    monkeypatch.setattr(checksums, "checksum", counting_checksum)
    return hash_count
