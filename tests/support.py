"""Comparison helpers and naive reference implementations for tests."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

NAN, INF = math.nan, math.inf


def open_database(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def collect_sorted(df):
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def _row_sort_key(row):
    """Return a sort key of non-float values, then rounded floats, so floating-point error cannot reorder rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        float(f"{value:.6g}") if isinstance(value, float) else -INF for value in row
    ]
    return exact_key, float_key


def _is_close(found, expected):
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-7, abs_tol=1e-9)
    return found == expected


def assert_same_table(found: pa.Table, expected: pa.Table):
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert found.column_names == expected.column_names
    assert len(found) == len(expected)
    sorted_tables = (
        sorted(zip(*table.to_pydict().values()), key=_row_sort_key)
        for table in (found, expected)
    )
    for found_row, expected_row in zip(*sorted_tables):
        for name, *values in zip(found.column_names, found_row, expected_row):
            assert _is_close(
                *values
            ), f"{name} is {values[0]}, not {values[1]}, in {found_row[:3]}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def logistic(margin):
    return 1 / (1 + np.exp(-np.asarray(margin)))


def pairwise_auc(labels, scores):
    """Compute AUC by comparing every positive (default) with every negative (non-default)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return (
        float(np.mean((positives > negatives) + (positives == negatives) / 2))
        if positives.size and negatives.size
        else None
    )


def goes_left(node, row):
    value = row[node.feature.lower()]
    if value is None or value != value:
        return node.missing_left
    return (
        value in node.left_levels if isinstance(value, str) else value < node.threshold
    )


def get_decision_path(tree, row):
    """Return the nodes a row visits from root to leaf."""
    nodes = {node.node_no: node for node in tree.nodes}
    path = [nodes[0]]
    while (node := path[-1]).left_no != -1:
        path.append(nodes[node.left_no if goes_left(node, row) else node.right_no])
    return path


def reference_margins(ensemble, rows):
    return np.array(
        [
            sum(get_decision_path(tree, row)[-1].leaf_value for tree in ensemble)
            for row in rows
        ]
    )
