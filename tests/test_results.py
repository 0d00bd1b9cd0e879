"""Test that every job expressible in SQL exactly matches its reference query."""

import pytest

from logwarden.catalog import JOBS
from tests.support import assert_matches_sql, load_reference_sql

# These jobs are covered by dedicated tests instead of reference SQL.
JOBS_WITHOUT_SQL = (
    "approx_accounts_per_address",
    "approx_delay_quantiles",
    "approx_hot_pages_stream",
    "approx_page_visitors",
    "attack_address_model",
    "dynamic_rule_arrival_replay",
    "login_anomaly_scores",
    "page_importance",
    "page_traffic_forecast",
    "request_files_load",
    "request_table_compaction",
)
JOBS_WITH_SQL = [
    name for name in JOBS if name not in (*JOBS_WITHOUT_SQL, "attack_address_scores")
]


def assert_job_matches_sql(name: str, session, tables) -> int:
    return assert_matches_sql(
        JOBS[name](session, tables), load_reference_sql(JOBS[name]), tables
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert assert_job_matches_sql(name, spark, sample_tables) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_tables, name):
    assert assert_job_matches_sql(name, spark, awkward_tables) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables_with_slicing(
    slicing, awkward_tables, name
):
    assert assert_job_matches_sql(name, slicing, awkward_tables) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_job_matches_sql(name, spark, empty_tables)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_on_empty_tables(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).count() == 0
