"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numbers = [v for v in row if isinstance(v, (int, float)) and not math.isnan(v)]
    return non_numeric, [round(number, 7) for number in numbers]


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, (int, float))):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
