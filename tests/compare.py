"""Helpers for comparing query results and folder contents."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.made_up import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def snapshot(folder: Path) -> dict[str, bytes]:
    """Return the contents of every non-hidden file under a folder, keyed by relative path."""
    rel_paths = {
        path: path.relative_to(folder) for path in folder.rglob("*") if path.is_file()
    }
    visible = (
        path
        for path, rel_path in rel_paths.items()
        if not any(p[0] in "._" for p in rel_path.parts)
    )
    return {str(rel_paths[path]): path.read_bytes() for path in visible}
