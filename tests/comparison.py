"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeledger.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_keys = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table({**exact_keys, **float_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    atol: float = 1e-7,
) -> None:
    """Assert that the rows match in any order, comparing floats with ``rtol=1e-9`` and the given ``atol``."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    if isinstance(expected, list):
        assert not expected or set(expected[0]) == set(schema.names)
        expected = pa.Table.from_pylist(expected, schema)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(schema.names).cast(schema)
    )
    for field in schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=atol
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}; the first is\n"
            f"{actual.take(mismatches[:1]).to_pylist()} instead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )
