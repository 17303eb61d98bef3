"""The determined jobs also agree with DuckDB on the small tables full of odd rows
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from crease.plans import analytics as an
from tests.compare import assert_same_rows, rows_of_duck
from tests.conftest import data_root, duck_for
from tests.test_against_duckdb import CASES


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    names, rows = rows_of_duck(duck_odd, sql)
    assert_same_rows(job(spark, odd_dir), names, rows)


UNDETERMINED = [an.team_strength_ratings, an.approx_distinct_players_per_season,
                an.approx_innings_total_quantiles, an.win_probability_model,
                an.innings_score_projection, an.player_of_match_model]


@pytest.mark.parametrize("job", UNDETERMINED, ids=[j.__name__ for j in UNDETERMINED])
def test_estimating_jobs_run_on_odd_rows(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert rows
    for r in rows:
        for v in r:
            assert not (isinstance(v, float) and v != v), r
