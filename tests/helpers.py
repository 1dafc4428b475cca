"""Test helpers for building input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from touchline.plans import sql
from touchline.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from row dicts using the declared schema. Missing fields are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def write_input(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def read_input(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def run_reference_sql(query_name, data_dir):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.execute(f"CREATE VIEW {table_name} AS FROM '{path}'")
        return pa.table(conn.sql(sql.load_sql(query_name)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of row dicts are equal within float tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    columns = sorted({column for row in (*actual, *expected) for column in row})
    float_columns = {
        key
        for row in (*actual, *expected)
        for key in row
        if isinstance(row[key], float)
    }

    def sort_key(row):
        exact_values = [
            (row[key] is None, str(row[key]))
            for key in columns
            if key not in float_columns
        ]
        return exact_values, [row[key] or 0 for key in sorted(float_columns)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            key: expected_row[key]
            for key in columns
            if not _values_match(actual_row[key], expected_row[key], tolerance)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def assert_matches_reference_sql(df, query_name, data_dir):
    actual = df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_timestamp(
            expected_field.type
        ), actual_field.name
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def list_data_files(data_dir):
    return {path for path in Path(data_dir).rglob("*.parquet") if path.is_file()}


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
