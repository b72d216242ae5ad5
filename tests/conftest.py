"""Shared fixtures: one local Spark session and a fresh output folder per test."""

from __future__ import annotations

import pytest

from claimsight.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    out = tmp_path_factory.mktemp("published")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=str(ckpt))
    session.conf.set("spark.claimsight.output.dir", str(out))
    yield session


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)
