import os
from pathlib import Path

import pytest

from cofferlake.functions.tokens import TokenKey
from cofferlake.session import SHORT_JOB_CONF, create_local_session
from cofferlake.settings import TOKEN_KEY_CONF
from tests.bank import SECRET, BankBuilder
from tests.results import JobResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and a non-UTF-8 JVM charset; results must not depend on either."""
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.defaultJavaOptions": "-Dfile.encoding=US-ASCII",
            TOKEN_KEY_CONF: SECRET,
            **SHORT_JOB_CONF,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def key():
    return TokenKey(SECRET)


@pytest.fixture(scope="session")
def extracts_of(spark, tmp_path_factory):
    """Return a function that writes a bank's extracts to a new directory and returns its path."""
    return lambda bank: bank.write(tmp_path_factory.mktemp("extracts"))


@pytest.fixture(scope="session")
def run_jobs(spark, extracts_of):
    """Return a function that runs jobs concurrently on a ``BankBuilder``'s extracts."""

    def run(bank: BankBuilder, *job_names: str) -> JobResults:
        return JobResults(spark, extracts_of(bank), job_names)

    return run
