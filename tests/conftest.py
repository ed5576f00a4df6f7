import pytest

from tests import builders
from tests.support import LOW_LIMITS_CONF
from tillflow import session


@pytest.fixture(scope="session")
def spark():
    spark_session = (
        session.session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return session.configure(spark_session)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with nulls, ties, duplicates, hot keys and malformed records."""
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def tight_limits(spark):
    with session.settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
