"""Helpers to compute expected results without Spark and compare tables ignoring row order."""

import json
import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, for computing expected results by brute force."""
    return run_sql(f"SELECT * FROM {table_name}", data_dir).to_pylist()


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find the connected components with at least two nodes by brute force."""
    node_to_component = {}
    for src, dst in edges:
        merged = node_to_component.get(src, frozenset([src])) | node_to_component.get(
            dst, frozenset([dst])
        )
        node_to_component.update(dict.fromkeys(merged, merged))
    return {component for component in node_to_component.values() if len(component) > 1}


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, type families and rows match, comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_family, actual.schema.types)) == list(
        map(_get_type_family, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _get_type_family(data_type: pa.DataType) -> str:
    """Return the type name without its engine-specific width. Scale-0 decimals count as integers."""
    if pa.types.is_decimal(data_type):
        return (
            f"decimal with {data_type.scale} places" if data_type.scale else "integer"
        )
    if pa.types.is_list(data_type):
        return f"list of {_get_type_family(data_type.value_type)}"
    return "integer" if pa.types.is_integer(data_type) else str(data_type)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            map(_canonicalize_json, column.to_pylist())
            if name == "raw_json"
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    sort_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _canonicalize_json(text: str | None) -> str | None:
    try:
        value = json.loads(text, parse_float=Decimal)
        return json.dumps(value, sort_keys=True, default=Decimal.as_integer_ratio)
    except (TypeError, ValueError):
        return text


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
