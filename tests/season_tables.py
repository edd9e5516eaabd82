"""Where the raw tables for tests are."""

from __future__ import annotations

import os
from pathlib import Path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A folder of raw tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the copy with odd rows."""
    return str(DATA_ROOT / name)
