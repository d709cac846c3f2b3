import pandas as pd
import pytest

from lapsewatch.queries import features_sql
from lapsewatch.queries.programme import Programme
from lapsewatch.session import get_session
from lapsewatch.sources.scratch import materialize
from tests.awkward import write_edge_case_programme
from tests.support import FORCE_SHUFFLE_SETTINGS, get_test_data_dir, run_sql_to_pandas


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def with_settings(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(with_settings):
    with_settings(FORCE_SHUFFLE_SETTINGS)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_programme(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Programme:
    return Programme(spark, awkward_dir)


@pytest.fixture(scope="session")
def features(spark):
    """Return the feature table of the medium-sized programme, which is large enough for model evaluation."""
    return materialize(Programme(spark, get_test_data_dir("sf0.01")).features())


@pytest.fixture(scope="session")
def feature_rows() -> pd.DataFrame:
    """Return the same rows as `features`, computed with the reference SQL query."""
    return run_sql_to_pandas(get_test_data_dir("sf0.01"), features_sql.FEATURE_TABLE)
