"""Tests that job results are unaffected by simulated executor loss, which drops shuffle output and cached blocks."""

import pytest

from tallyworks.plans import (
    brackets,
    brackets_sql,
    finalists,
    finalists_sql,
    matches,
    matches_sql,
)
from tests.support import assert_matches_sql


@pytest.mark.usefixtures("tiny_tasks", "losing_executors")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            finalists.modelling_table, finalists_sql.MODELLING_TABLE, id="medians"
        ),
        pytest.param(
            brackets.rank_candidates, brackets_sql.RANK_CANDIDATES, id="ranking"
        ),
        pytest.param(
            brackets.knockout_given_draw,
            brackets_sql.KNOCKOUT_GIVEN_DRAW,
            id="knockout",
        ),
        pytest.param(
            matches.stream_team_year_totals,
            matches_sql.STREAM_TEAM_YEAR_TOTALS,
            id="stream",
        ),
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
