import os

import pytest

from mailscope.session import (
    MAX_LEXICON_WORDS,
    MAX_ROWS_PER_KEY,
    MAX_WHOLE_FILE_BYTES,
    build_session,
    temporary_settings,
)

# These limits force small test inputs through the query plans meant for large or skewed data.
TINY_LIMITS = {
    MAX_ROWS_PER_KEY.key: "5",
    MAX_LEXICON_WORDS.key: "0",
    MAX_WHOLE_FILE_BYTES.key: "0",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m",
    }
    return build_session("mailscope-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def themed_dir():
    """Return the path of a dataset with enough messages for topic modelling."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tiny_limits(spark):
    with temporary_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def either_plan(request, spark):
    with temporary_settings(
        spark, TINY_LIMITS if request.param == "tiny limits" else {}
    ):
        yield
