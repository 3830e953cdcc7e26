"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from tests.support import SECRET
from wardline.functions.tokens import SECRET_ENV_VAR, Pseudonymizer
from wardline.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        # Tests run many short jobs that finish before full JIT optimisation would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def secret():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SECRET_ENV_VAR, SECRET)
        yield


@pytest.fixture
def key(spark):
    return Pseudonymizer(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
