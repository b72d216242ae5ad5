"""Where the test data folders are, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["claim_lines", "claim_file_rows", "partner_claim_extract", "feature_requests", "enrollment_spans", "claim_payments"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    """A data folder: ``sf0.001`` and the like live under TEST_DATA_DIR; ``odd`` beside them."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
