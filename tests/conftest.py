import os

import pytest

from tests.odd_rows import write_sample_with_edge_cases
from zonecast.model.forecaster import Boosting
from zonecast.plans.models import save_new_model
from zonecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "zonecast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset large enough to train a meaningful model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_sample_with_edge_cases(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def model_dir(spark, odd_dir) -> str:
    """Train and save a small model for testing inference jobs."""
    return save_new_model(spark, odd_dir, Boosting(trees=3, depth=4))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
