from __future__ import annotations

import os

import pytest

from perigee.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="perigee-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
