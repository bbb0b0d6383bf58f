"""Helpers for building small inputs and for comparing results."""

from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketheat.sources.inputs import SCHEMAS
from marketheat.sources.layouts import ZIP_MEASURES


def run_sql(statement: str, folder) -> pa.Table:
    """Run DuckDB SQL with each input table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _type_name(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_cols = {
        n: table[n].cast(pa.float32())
        for n in table.column_names
        if n not in exact_cols
    }
    keys = pa.table(exact_cols | float_cols)
    return table.take(
        pc.sort_indices(keys, [(n, "ascending") for n in keys.column_names])
    )


def input_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def input_frame(spark, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(input_table(name, records))


def write_inputs(folder: Path, **records_by_name: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in records_by_name.items():
        pq.write_table(input_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def make_listing(zip_code, month, name="town, st", level=1.0, **overrides) -> dict:
    """Build a raw ZIP listing row. Unspecified measures default to ``level``."""
    dimensions = {"postal_code": zip_code, "zip_name": name, "month_date_yyyymm": month}
    return dimensions | dict.fromkeys(ZIP_MEASURES, level) | overrides


def make_release(day: int, months: list[str], **level_by_zip: float) -> list[dict]:
    """Build the rows of a release published on the given day of July 2026."""
    published_at = datetime(2026, 7, day, tzinfo=UTC)
    return [
        make_listing(zip_code, month, level=level, published_at=published_at)
        for zip_code, level in level_by_zip.items()
        for month in months
    ]


def month(index: int) -> date:
    """Return the first day of the month ``index`` months after January 2020."""
    return date(2020 + index // 12, index % 12 + 1, 1)


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def data_files(folder) -> set[Path]:
    """Recursively find the Parquet files under ``folder`` that contain at least one row."""
    files = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {path for path in files if pq.read_metadata(path).num_rows}


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)
