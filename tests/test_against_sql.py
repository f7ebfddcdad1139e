"""Check that every job with reference SQL returns exactly the same result as that SQL.

All jobs must also handle empty tables. Small jobs mostly wait for Spark rather than compute, so
the selected checks run concurrently and each test waits on its own future.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from threading import Lock

import pytest

from rollbook.cli import JOBS
from tests.compare import assert_matches_sql, assert_rows
from tests.statements import STATEMENTS

ORDERED_JOBS = {
    "lowest_completion_centres",
    "absent_fellows",
    "attendance_trend",
    "certification_ranking",
    "at_risk_fellows",
    "fellows_by_score",
    "first_bad_roster_rows",
    "lowest_certification_centres",
    "returns_newest_first",
}

CASES = [*product(["sample", "awkward"], STATEMENTS), *product(["empty"], JOBS)]

# Some jobs register views or tables under fixed names, so runs of the same job must not overlap.
_JOB_LOCKS = {name: Lock() for name in JOBS}


def check(spark, data_dir: str, name: str) -> None:
    with _JOB_LOCKS[name]:
        result_df = JOBS[name](spark, data_dir)
        if name in STATEMENTS:
            assert_matches_sql(
                result_df, STATEMENTS[name], data_dir, ordered=name in ORDERED_JOBS
            )
        elif name == "table_fingerprints":
            assert_rows(
                result_df.select("rows_in", "rows_out", "rerun_matches"),
                [(0, 0, True)] * 4,
            )
        elif name == "cleaning_dry_run":
            assert_rows(
                result_df.select("rows_in", "rows_out", "issue"), [(0, 0, None)] * 4
            )
        else:
            assert_rows(result_df, [])


@pytest.fixture(scope="module")
def outcomes(request, spark):
    futures = {}
    pool = ThreadPoolExecutor(max_workers=4)
    for test in request.session.items:
        if test.module is request.module:
            tables, name = (test.callspec.params[key] for key in ("tables", "name"))
            data_dir = request.getfixturevalue(f"{tables}_dir")
            futures[tables, name] = pool.submit(check, spark, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference(outcomes, tables, name):
    outcomes[tables, name].result()
