import os
import tempfile

import pytest

from marketlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="marketlens-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The sf0.01 tables, on which reports are compared with reference SQL."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    from tests.helpers import duck_connection

    return duck_connection(sf)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marketlens-case-")
