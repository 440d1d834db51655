"""Helpers for comparing job output with expected rows, ignoring row order and allowing floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from filingworks.specs import build_spec_sql


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_table_records(data_dir, table_name):
    """Read a raw table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.register(table_path.stem, pq.read_table(table_path))
        return connection.sql(sql).to_arrow_table()


def query_spec_records(data_dir, spec_name):
    """Run the named SQL spec and return its rows as dicts."""
    return run_sql(data_dir, build_spec_sql(spec_name)).to_pylist()


def _sort_key(row):
    non_float_key = [
        repr(None if isinstance(value, float) else str(value)) for value in row.values()
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts have the same rows and column order, ignoring row order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        if not all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_spec(df, data_dir, spec_name):
    """Assert that a DataFrame matches the columns, types and rows of the named SQL spec. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, build_spec_sql(spec_name))
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return expected.num_rows


def get_final_plan(df):
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_peak_metric(df, metric):
    """Execute a DataFrame and return the maximum value of ``metric`` across its physical plan nodes."""

    def iter_metric_values(node):
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            yield from iter_metric_values(
                node.plan()
                if node.nodeName().endswith("QueryStage")
                else node.executedPlan()
            )
        if node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for index in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(index))

    df.collect()
    return max(iter_metric_values(df._jdf.queryExecution().executedPlan()), default=0)
