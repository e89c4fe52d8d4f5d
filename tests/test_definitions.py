import os
from pathlib import Path

import duckdb
import pytest

from aerostrata.definitions import SQL_JOB_NAMES, load_sql_definition
from aerostrata.jobs import JOBS
from tests.support.compare import assert_rows_equal
from tests.support.made_up import SCHEMAS


@pytest.fixture(scope="module")
def folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_definition(spark, folder, database, name):
    expected = database.sql(load_sql_definition(name))
    actual_df = JOBS[name](spark, folder)
    assert actual_df.columns == list(expected.columns)
    assert_rows_equal(actual_df, expected.fetchall())
