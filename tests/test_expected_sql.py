"""Each job that has expected-result SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from eventboard.plans import incidents, expected_sql, ridership, stations, trains, transit
from tests.compare import assert_same_rows

JOBS = {}
for module in (incidents, stations, transit, trains, ridership):
    for name in expected_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_names_a_job():
    assert set(expected_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    data_dir = str(data_root / scale)
    df = JOBS[name](spark, data_dir)
    assert_same_rows(df, expected_sql()[name], data_dir)
