"""Fixtures for the sample corpus and for testing both broadcast and shuffle joins."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run a test twice: with the default settings and with broadcasting disabled."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")
