"""Fixture for locating the corpus test tables."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("tables"))
