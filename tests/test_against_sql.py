"""Compare each job's output with its reference SQL, for jobs that can be expressed in plain SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roundstats.catalog import JOBS
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    session_settings,
    get_reference_sql,
    write_tables,
)

REFERENCE_SQL_BY_JOB = {name: sql for name in JOBS if (sql := get_reference_sql(name))}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), player_rounds=[], current_round=[]
    )


@pytest.fixture(scope="module")
def results(request, spark, awkward_data, empty_data):
    """Return a future per selected job and dataset. Jobs run concurrently, as planning dominates on small inputs."""
    data_dir_by_test = {
        "test_on_awkward_rows": awkward_data,
        "test_on_empty_tables": empty_data,
    }
    selected_tests = [
        item for item in request.session.items if item.originalname in data_dir_by_test
    ]
    runs = [
        (item.callspec.params["name"], data_dir_by_test[item.originalname])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            run: pool.submit(
                lambda name, data_dir: collect_rows(JOBS[name](spark, data_dir)), *run
            )
            for run in runs
        }


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_on_awkward_rows(results, awkward_data, name):
    expected = run_sql(REFERENCE_SQL_BY_JOB[name], awkward_data)
    assert expected
    assert_same_rows(results[name, awkward_data].result(), expected)


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_on_empty_tables(results, empty_data, name):
    assert_same_rows(
        results[name, empty_data].result(),
        run_sql(REFERENCE_SQL_BY_JOB[name], empty_data),
    )


@pytest.mark.parametrize("name", ["repeated_round_keys"])
def test_with_non_default_session_config(spark, awkward_data, like_a_large_run, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with session_settings(spark, conf_overrides):
        assert_same_rows(
            JOBS[name](spark, awkward_data),
            run_sql(REFERENCE_SQL_BY_JOB[name], awkward_data),
        )
