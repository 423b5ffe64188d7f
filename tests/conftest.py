import os
from pathlib import Path

import pytest

from govlake.session import create_session
from govlake.sources.schemas import FEED_SCHEMAS
from tests.support import write_feed_file
from tests.unruly_feeds import generate_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone far from UTC, with DST. Results must not depend on the zone."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    """Directory of realistic feeds for a small tenant."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly_folder(spark, tmp_path_factory) -> str:
    """Directory of feeds in which nearly every row is an edge case."""
    folder = tmp_path_factory.mktemp("unruly")
    for feed, rows in generate_edge_case_feeds(seed=1).items():
        write_feed_file(folder, feed, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    """Directory of empty feeds."""
    folder = tmp_path_factory.mktemp("empty")
    for feed in FEED_SCHEMAS:
        write_feed_file(folder, feed, [])
    return str(folder)
