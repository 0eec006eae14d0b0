"""Compare a DataFrame with expected rows, ignoring row order."""

import math
from collections import Counter


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that ``df`` matches ``expected``: tuples in column order, or dicts that include all of its columns."""
    columns = df.columns
    expected = [
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual = collect_tuples(df)
    double_indices = [
        idx for idx, (_, dtype) in enumerate(df.dtypes) if dtype == "double"
    ]

    def exact_match_key(row):
        values = (
            value is None if idx in double_indices else value
            for idx, value in enumerate(row)
        )
        return tuple(
            tuple(value) if isinstance(value, list) else value for value in values
        )

    actual_counts = Counter(map(exact_match_key, actual))
    expected_counts = Counter(map(exact_match_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}: {len(extra)} extra {extra[:3]}, {len(missing)} lacking {missing[:3]}"

    index_by_key = {key: idx for idx, key in enumerate(actual_counts)}

    def sort_key(row):
        return index_by_key[exact_match_key(row)], [
            row[idx] or 0 for idx in double_indices
        ]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for idx in double_indices:
            assert math.isclose(
                row[idx] or 0, expected_row[idx] or 0, rel_tol=1e-9, abs_tol=1e-9
            ), (row, expected_row)
