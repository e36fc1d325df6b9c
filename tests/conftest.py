"""Shared fixtures: a Spark session and a data directory of sample tables plus handwritten edge-case rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.runtime import SMALL_TABLE_BYTES, SMALL_TABLE_SETTING
from forecourt.schemas import TABLES
from forecourt.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import override_conf, write_rows

SIZE_LIMITS = {
    "small": {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        SMALL_TABLE_SETTING: str(SMALL_TABLE_BYTES),
    },
    "large": {"spark.sql.autoBroadcastJoinThreshold": "-1", SMALL_TABLE_SETTING: "-1"},
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR that query tests read",
    )
    parser.addoption(
        "--as-large",
        action="store_true",
        help="make every job take its path for large inputs",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    local_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which do not benefit from large memory pages.
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    size_limits = SIZE_LIMITS[
        "large" if pytestconfig.getoption("--as-large") else "small"
    ]
    session = build_session("local[4]", local_conf | size_limits)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=SIZE_LIMITS)
def any_size(request, spark):
    """Run a test twice: with small-table optimizations, and with tables treated as too large to broadcast or hold in memory."""
    with override_conf(spark, SIZE_LIMITS[request.param]):
        yield request.param


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory, pytestconfig) -> str:
    output_dir = tmp_path_factory.mktemp("tables")
    for table in TABLES:
        sample = pq.read_table(
            sample_root / pytestconfig.getoption("--scale") / f"{table}.parquet"
        )
        write_rows(
            output_dir / f"{table}.parquet",
            sample.to_pylist() + EDGE_CASE_ROWS[table],
            sample.schema,
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, list[dict]]:
    """Load the rows of each table in ``data_dir`` for the brute-force reference implementations."""
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in TABLES
    }
