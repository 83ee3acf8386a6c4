"""Shared fixtures."""

import logging

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import get_data_dir, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def logged(caplog):
    """Capture library logs as plain text, since PySpark switches the capture handler to JSON after logging an error."""
    caplog.set_level(logging.INFO, "siftwell")
    caplog.handler.setFormatter(logging.Formatter())
    return caplog
