import os
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quaybook import session
from tests.support import awkward, build


def pytest_addoption(parser):
    parser.addoption("--data-dir", help="compare the jobs on this data folder instead")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset and DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    spark = session.build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory) -> str:
    """Return ``--data-dir`` if set, otherwise a directory of sample data plus edge-case rows."""
    if override_dir := request.config.getoption("--data-dir", None):
        return override_dir
    dataset_dir = tmp_path_factory.mktemp("data")
    for name, rows in awkward.generate_tables().items():
        path = build.write_table(dataset_dir, name, rows)
        pq.write_table(
            pq.read_table(samples / "sf0.01" / path.name), path / "sample.parquet"
        )
    return str(dataset_dir)


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session.setting(spark, key, value))


@pytest.fixture
def as_if_large(setting):
    """Force the code paths used for tables that are too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
