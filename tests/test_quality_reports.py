"""Reports over a whole table: what their groups hold, and odd values."""

from __future__ import annotations

from nordvaer.operators.quality import column_profile, duplicate_rows

# Made-up rows: repeated ones, nulls, NaN and both zeros.
ROWS = [(1, 0.0, "a"), (1, -0.0, "a"), (2, float("nan"), None), (2, float("nan"), None), (None, None, ""), (3, 1.5, "A")]


def test_profile_groups_single_values(spark):
    profile = column_profile(spark.createDataFrame(ROWS, "n long, x double, s string"))
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in profile.collect()} == {("n", 1, 5, 0, 3), ("x", 1, 5, 2, 3), ("s", 2, 4, 0, 3)}
    empty = column_profile(spark.createDataFrame([], "n long, x double"))
    assert {tuple(r) for r in empty.collect()} == {("n", 0, 0, 0, 0), ("x", 0, 0, 0, 0)}


def test_only_rows_that_may_repeat_are_grouped_whole(spark):
    repeated = duplicate_rows(spark.createDataFrame(ROWS, "n long, x double, s string"))
    assert "LeftSemi" in repeated._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.n, str(r.x).lstrip("-"), r.s, r.copies) for r in repeated.collect()) == [(1, "0.0", "a", 2), (2, "nan", None, 2)]
