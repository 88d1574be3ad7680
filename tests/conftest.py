from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from recfeed.session import build_session

TABLES = ["order_export", "product_export", "user_labels", "train_rows", "test_rows", "candidate_lists", "item_vectors"]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return data_root()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        app_name="recfeed-tests",
        shuffle_partitions=4,
        conf={
            "recfeed.output.dir": str(scratch / "out"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def duck_for(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples, for order-insensitive comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
