"""Shared pytest fixtures."""

import pytest

from fairnight.operators import components, joins, quantiles, ranking
from fairnight.sources.workspace import Workspace
from tests.support import data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return data_folder("sf0.01")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 10)
    monkeypatch.setattr(quantiles, "GROUP_ROWS", 20)
    monkeypatch.setattr(ranking, "SORT_ROWS", 3)
    monkeypatch.setattr(components, "LOCAL_EDGES", 3)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
