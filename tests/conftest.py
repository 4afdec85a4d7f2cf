from __future__ import annotations

import pytest

from riskward.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Neither UTC nor the hospital's time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory containing the smallest test dataset plus edge-case and malformed rows."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
