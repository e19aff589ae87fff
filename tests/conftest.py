import os
import shutil
import tempfile

import pytest

from trailhead.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="trailhead-tests", cores="4", shuffle_partitions=4)
    ckpt = tempfile.mkdtemp(prefix="trailhead-test-ckpt-")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
    shutil.rmtree(ckpt, ignore_errors=True)


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows_of(spark, schema, rows):
    return spark.createDataFrame(rows, schema)
