"""Shared fixtures: a local Spark session and the staged test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables are skipped without it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="decanter-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("decanter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


# --------------------------------------------------------------------------
# Result comparison
# --------------------------------------------------------------------------

def normalize(v):
    """A comparable Python value: decimals as floats, instants as naive UTC."""
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return normalize(v.tolist())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, *, rel: float = 1e-6, abs_: float = 1e-6, label: str = "") -> None:
    """Compare two lists of row tuples as multisets, with float tolerance."""
    a = sorted([tuple(normalize(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(normalize(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q, rel, abs_), f"{label}: row {i} col {j}: {p!r} != {q!r}\n{x}\n{y}"
