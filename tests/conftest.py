import contextlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketheat import Results
from marketheat.runtime import build_session
from marketheat.sources.inputs import SCHEMAS

pytest.register_assert_rewrite("tests.support")

# Non-nullable columns; all others are nullable. Unlisted tables may also contain duplicate rows.
KEYED_TABLES = {
    "macro_catalog": ["series_id"],
    "macro_files": ["series_id"],
    "acs_payloads": ["batch_id", "payload"],
    "source_probes": ["source_name", "feed", "probed_at", "probe_ok", "has_local"],
    "fetch_states": ["state_id"],
    "source_files": ["source_name", "feed", "file_text"],
}
NON_NULL_COLUMNS = ["published_at", "csv_line"]
HOT_KEYS = {"postal_code": "777", "county_fips": "777", "region": "Zip Code: 00777"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "4g",
    }
    # Start Spark in a temporary directory so that, as on a cluster, workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    with contextlib.ExitStack() as stack:

        def override_conf(values: dict[str, str]) -> None:
            for name, value in values.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield override_conf


@pytest.fixture
def results(spark, tmp_path) -> Results:
    return Results(spark, tmp_path / "results")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def empty_folder(tiny_folder, tmp_path_factory) -> str:
    """Return a folder containing an empty copy of every input table."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(f"{tiny_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def roughened_folder(sample_folder, tmp_path_factory) -> str:
    """Return a folder of sample tables shuffled across files, with nulls, duplicates and key skew."""
    folder = tmp_path_factory.mktemp("roughened")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_folder}/{name}.parquet")
        num_rows = table.num_rows
        duplicate_indices = (
            [] if name in KEYED_TABLES else rng.integers(num_rows, size=num_rows // 10)
        )
        table = table.take(rng.permutation([*range(num_rows), *duplicate_indices]))
        for index, column in enumerate(table.column_names):
            values = table[column]
            if column in HOT_KEYS:
                values = pc.if_else(
                    rng.random(len(values)) < 1 / 3, HOT_KEYS[column], values
                )
            if column not in NON_NULL_COLUMNS + KEYED_TABLES.get(name, []):
                null_value = pa.scalar(None, values.type)
                values = pc.if_else(rng.random(len(values)) < 0.04, null_value, values)
            table = table.set_column(index, column, values)
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        for part_number, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), 3)
        ):
            pq.write_table(
                table.take(row_indices), table_dir / f"part-{part_number}.parquet"
            )
    return str(folder)
