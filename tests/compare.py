"""Helpers for comparing Spark results with reference SQL or with each other, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.plans import sql
from tillwatch.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Expand any shared subqueries and run the query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(sql.expand_subqueries(query)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floating-point values."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values, expected_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-7,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs:\n found  {actual_values}\n wanted {expected_values}"
            )


def assert_matches_sql(actual: DataFrame, data_dir: str, job: str) -> None:
    assert_rows_equal(actual, run_sql(data_dir, sql.load_statement(job)))


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_keys = [
        (name, "ascending")
        for name, data_type in normalized_fields
        if not pa.types.is_floating(data_type)
    ]
    return table.cast(pa.schema(normalized_fields)).sort_by(sort_keys)
