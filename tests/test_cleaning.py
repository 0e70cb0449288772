"""Column names of spreadsheets, made up for the test."""

from __future__ import annotations

import pytest

from martkit.operators.cleaning import normalize_column_names


def test_names_are_lower_cased_with_underscores(spark):
    table = normalize_column_names(spark.createDataFrame([(1, "a", None)], "`Employee ID` int, `Job Title` string, salary long"))
    assert table.columns == ["employee_id", "job_title", "salary"]
    assert tuple(table.first()) == (1, "a", None)


def test_names_that_become_equal_are_rejected(spark):
    with pytest.raises(ValueError, match="collide"):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`Job Title` int, job_title int"))
