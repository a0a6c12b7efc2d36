import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tidewell.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(folder)
    return str(folder)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the same plans as for large tables. Explicit hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
