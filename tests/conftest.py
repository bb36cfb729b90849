"""Shared fixtures for the Spark session and test tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tidyledger.operators import sizing
from tidyledger.session import build_session
from tidyledger.sources.tables import get_table_path

# These limits trigger size probing on the test tables and split their larger groups, lookups and files.
REDUCED_LIMITS = {
    sizing.SMALL_INPUT_BYTES: -1,
    sizing.BROADCAST_BYTES: 200_000,
    sizing.GROUP_ROWS: 400,
    sizing.GROUP_VALUES: 4000,
    sizing.PART_BYTES: 16_384,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that query tests read",
    )
    parser.addoption(
        "--setting",
        action="append",
        default=[],
        help="a Spark setting for the session, as name=value",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="let the test tables take the plans of large inputs",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # A fixed-size young generation reuses memory pages. Growing it touches new pages, which is slow in a VM.
        "spark.driver.defaultJavaOptions": (
            "-Xms2g -Xmn768m -XX:MetaspaceSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.buffer.pageSize": "2m",
        # On local disk, Hadoop spawns a process per file and checksum file, which dominates the runtime of tiny jobs.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    if request.config.getoption("as_if_large"):
        settings.update(
            {limit.setting: str(value) for limit, value in REDUCED_LIMITS.items()}
        )
    settings.update(pair.split("=", 1) for pair in request.config.getoption("setting"))
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory with copies of the selected tables, with edge-case rows appended."""
    source_dir = os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("tables")
    )
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(get_table_path(source_dir, name))
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            get_table_path(output_dir, name),
        )
    return output_dir


@pytest.fixture
def without_success_markers(spark):
    """Simulate a cluster that does not write `_SUCCESS` markers."""
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.fixture
def set_limit(spark):
    """Override a size limit for one test."""
    original_values = {}

    def override(limit, value):
        original_values.setdefault(limit, limit.of(spark))
        spark.conf.set(limit.setting, value)

    yield override
    for limit, value in original_values.items():
        spark.conf.set(limit.setting, value)


@pytest.fixture
def as_if_huge(set_limit):
    """Force the large-table code paths on small inputs: disable broadcasts and treat groups of ten as skewed."""
    set_limit(sizing.SMALL_INPUT_BYTES, -1)
    set_limit(sizing.BROADCAST_BYTES, -1)
    set_limit(sizing.GROUP_ROWS, 16)
    set_limit(sizing.GROUP_VALUES, 16)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test with both the small-table and large-table strategies."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
