from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")
