import os
import tempfile

import pytest

from changeyard.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="changeyard-tests", cores=4, shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """Folder of the smallest scale of the source tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """Folder of the small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
