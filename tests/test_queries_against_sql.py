"""Check that every query with a reference SQL statement matches its result exactly."""

import re
from importlib.resources import files

import pytest

from sendledger.queries import sql
from sendledger.queries.catalog import QUERIES
from tests.support import assert_same_table, run_sql

QUERIES_WITH_SQL = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]


def assert_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_same_table(result_df.toArrow(), run_sql(sql.load_statement(name), data_dir))
    return result_df


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)
