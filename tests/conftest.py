import os

import pytest

from meteospark.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A zone with a non-zero offset, so any accidental use of the session zone shows.
    session = local_session(cores=4, shuffle_partitions=4, time_zone="America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")
