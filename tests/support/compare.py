"""Assertion helpers that ignore row order and allow for floating-point error."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from types import ModuleType

import pytest
from pyspark.sql import DataFrame


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, "nan" if math.isnan(value) else f"{round(value, 4) + 0.0:.4f}")
    return (0, repr(value))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*p, tolerance) for p in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    actual: list[dict], expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal within `tolerance`, ignoring row order.

    `expected` holds dictionaries with the same columns, or tuples in the same column order.
    """
    expected = list(expected)
    if actual and expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])

    def sort_rows(rows: list) -> list[tuple]:
        return sorted(
            (tuple(r.values() if isinstance(r, dict) else r) for r in rows),
            key=_sort_key,
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_top_k(
    rows: Iterable[tuple],
    scores: Mapping[Hashable, Mapping],
    k: int,
    tolerance: float = 1e-6,
) -> None:
    """Assert that `(key, rank, item, score)` rows list the top `k` items for each key.

    Items whose scores are within `tolerance` of each other may appear in either order.
    """
    entries_by_key = defaultdict(list)
    for key, *entry in rows:
        entries_by_key[key].append(entry)
    assert set(entries_by_key) == {key for key, items in scores.items() if items}
    for key, entries in entries_by_key.items():
        ranks, items, actual_scores = zip(*sorted(entries))
        top_scores = pytest.approx(
            sorted(scores[key].values(), reverse=True)[:k], abs=tolerance
        )
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert [scores[key][item] for item in items] == top_scores
        assert list(actual_scores) == top_scores


def values(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return each row as a tuple of the given columns, or of all columns if none are given."""
    return [tuple(row[column] for column in columns or row) for row in rows]


def build_sql_test_cases(queries: ModuleType, sql: ModuleType) -> list:
    """Build a test case for each query function that has a matching upper-case SQL constant."""
    names = [
        name for name in vars(sql) if name.isupper() and hasattr(queries, name.lower())
    ]
    return [
        pytest.param(getattr(queries, n.lower()), getattr(sql, n), id=n.lower())
        for n in names
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()
