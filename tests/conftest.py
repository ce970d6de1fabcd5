import contextlib
import os

import pytest

from prevalens import limits
from prevalens.session import build_session
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Fail on a missing join key instead of running an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # A large UTC offset exposes dates mistakenly computed in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start in a temp directory so Python workers cannot import this package, as on a cluster without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("prevalens-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_limit(spark):
    """Override a size limit for the duration of a test."""
    overridden_limits = []

    def override_limit(limit: limits.Limit, value: int) -> None:
        overridden_limits.append(limit)
        spark.conf.set(limit.key, value)

    yield override_limit
    for limit in overridden_limits:
        spark.conf.unset(limit.key)


@pytest.fixture
def many_tasks(spark):
    """Use many shuffle partitions and disable AQE coalescing, so small inputs are partitioned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "101",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_data_plans(set_limit):
    """Lower the size limits so that small inputs use the query plans meant for very large tables."""
    set_limit(limits.BROADCAST_BYTES, 0)
    set_limit(limits.GROUP_ROWS, 5)
    set_limit(limits.REGION_ROWS, 20)
