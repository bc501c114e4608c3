import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import awkward_tables
from tests.books import build_warehouse_rows
from tests.builders import write_tables
from tests.compare import collect_rows
from tests.settings import FORCE_SHUFFLE_CONF, changed_settings
from tillsight.catalog import QUERIES
from tillsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # A time zone with daylight saving and a half-hour offset exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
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
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on a dataset built from payment overrides, optionally replacing whole tables."""

    def run_query(
        name: str, payment_overrides: list[dict], tables: dict | None = None, **options
    ):
        data_dir = write_tables(
            tmp_path_factory.mktemp("book"),
            build_warehouse_rows(payment_overrides) | (tables or {}),
        )
        return collect_rows(QUERIES[name](spark, data_dir, **options))

    return run_query


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def spread_out(configure):
    configure(FORCE_SHUFFLE_CONF)
