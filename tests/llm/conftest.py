"""Shared Spark configuration for the corpus operator tests."""

import pytest

from rowyard.session import temporary_settings
from tests.support import LARGE_DATA_CONF


@pytest.fixture
def as_on_large_data(spark):
    with temporary_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"}
    ):
        yield
