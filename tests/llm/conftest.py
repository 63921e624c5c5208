"""Fixtures for the corpus operators."""

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from chattide.llm.blocks import BLOCK_BYTES_SETTING

# Disable Hypothesis timing checks: Spark runs on the same machine, so timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """A session that simulates a large corpus with small blocks and no automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_BYTES_SETTING, "4096")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
