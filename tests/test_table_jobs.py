"""Test the side effects of jobs on stored tables and check that retries are idempotent."""

from datetime import timedelta

import pytest

from sendledger.plans import publishing
from sendledger.plans.run import Run
from sendledger.queries import sql
from sendledger.queries.defaults import RUN_STAMP
from sendledger.sources.store import Store, read_table

RUN = Run("job", RUN_STAMP + timedelta(hours=1))
NEXT_RUN = Run("job", RUN_STAMP + timedelta(days=1))


@pytest.fixture
def store(spark, tmp_path, odd_dir):
    return Store(spark, str(tmp_path), odd_dir)


@pytest.fixture
def rows(spark, odd_dir):
    return read_table(spark, odd_dir, "report_rows")


def test_refresh_overwrites_dashboard_table(store):
    day_count = publishing.refresh_dashboard(store, RUN).count()
    publishing.refresh_dashboard(store, NEXT_RUN)
    assert store.table("daily_engagement").read().count() == day_count
