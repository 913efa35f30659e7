from __future__ import annotations

import os

import pytest

from sectorsift.common import joins
from sectorsift.session import SMALL_DATA_SETTINGS, build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.driver.memory": "6g",
        # Use a half-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Allow one retry per task, since tasks can also fail and be retried on a cluster.
    session = build_session("sectorsift tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def handmade_tables(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("handmade"), odd_tables.build_rows_by_table()
    )


@pytest.fixture(scope="session", params=["sample_tables", "handmade_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths: no broadcast joins, no partition coalescing, and tiny batches and shards."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        }
    )
