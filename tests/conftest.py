"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tenantlens.operators.staging import stage_accounts, stage_campaigns, stage_events
from tenantlens.session import build_session
from tenantlens.sources.schemas import RAW_ACCOUNTS, RAW_CAMPAIGNS, RAW_EVENTS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[8]",
        spark__sql__shuffle__partitions="8",
        spark__sql__warehouse__dir=str(scratch / "warehouse"),
        spark__tenantlens__store=str(scratch / "store"),
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def event(event_id, client, account, date, event_type="impression", revenue=None, campaign="camp_1",
          loaded=LOADED):
    """One made-up raw event row in declared column order."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return (event_id, campaign, client, date, event_type, account, revenue, loaded)


def raw_events(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS)


def staged_events(spark, rows):
    return stage_events(raw_events(spark, rows))


def staged_campaigns(spark, rows):
    """Rows of (campaign_id, client_id, channel, campaign_name, start, end, budget)."""
    return stage_campaigns(spark.createDataFrame(rows, RAW_CAMPAIGNS))


def staged_accounts(spark, rows):
    """Rows of (account_id, account_name, industry, employee_count, client_id)."""
    return stage_accounts(spark.createDataFrame(rows, RAW_ACCOUNTS))
