"""Order-independent assertions for comparing DataFrames with expected rows."""

import math
from collections import Counter

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _mask_floats(row: tuple) -> tuple:
    return tuple("number" if isinstance(value, float) else value for value in row)


def _row_sort_key(row: tuple) -> tuple:
    exact_key = tuple((value is not None, value) for value in _mask_floats(row))
    return exact_key, tuple(
        round(value, 6) for value in row if isinstance(value, float)
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = [tuple(row) for row in expected]
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7), (
                    actual_row,
                    expected_row,
                )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
