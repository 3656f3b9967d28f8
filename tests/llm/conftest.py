import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    """The smallest folder of corpus tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
