import os
from pathlib import Path

import pytest

from roundstats.ml.forest import ForestSettings
from roundstats.ml.model import PointsModel
from roundstats.operators.joins import BROADCAST_LIMIT_SETTING
from roundstats.plans.inputs import read_examples
from roundstats.schema import TRAINING_SEASONS
from roundstats.session import build_session
from tests import made_up
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny plans once each, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_large_run(spark):
    """Disable broadcasts and AQE partition coalescing, so that small inputs exercise the large-data code paths."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Data directory with small versions of all four tables, containing edge cases and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        player_rounds=made_up.generate_edge_case_panel(),
        current_round=made_up.generate_edge_case_round(),
        round_files=made_up.generate_edge_case_files(),
        market_payloads=made_up.generate_edge_case_payloads(),
    )


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def saved_model(spark, awkward_data, tmp_path_factory) -> str:
    """Path to a small points model trained on the edge-case panel."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    PointsModel.fit(
        read_examples(spark, awkward_data, TRAINING_SEASONS), ForestSettings(trees=10)
    ).save(model_dir)
    return model_dir
