"""Compare results as multisets of rows, ignoring order."""

from datetime import UTC, datetime

import pytest


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def _normalize_value(value):
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows (tuples, or dicts with the same keys) match in any order."""
    actual, expected = list(actual), list(expected)
    if actual and isinstance(actual[0], dict):
        columns = list(actual[0])
        assert all(set(row) == set(columns) for row in expected)
        actual, expected = (
            [[row[name] for name in columns] for row in rows]
            for rows in (actual, expected)
        )
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)
