"""Where the test tables lie."""

from __future__ import annotations

import os

import pytest


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1; tests that need it are skipped without it."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
