import os

import pytest

from sparkwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", shuffle_partitions=8, shared_path=str(tmp_path_factory.mktemp("shared")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def con01(sf01):
    from tests.oracle import duck

    return duck(sf01)


@pytest.fixture(scope="session")
def con_odd(odd):
    from tests.oracle import duck

    return duck(odd)
