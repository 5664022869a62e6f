"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans.catalog import PLANS
from feedgauge.sources.schemas import SCHEMAS


def run_duckdb(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, casting timestamps to timezone-naive UTC."""
    table = df.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def collect_pandas(df: DataFrame) -> pd.DataFrame:
    return collect(df).to_pandas()


def collect_records(df: DataFrame) -> list[dict]:
    return collect(df).to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row as a dict, failing unless there is exactly one."""
    (row,) = collect_records(df)
    return row


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    values = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            filled = actual_col.fill_null(0), expected_col.fill_null(0)
            np.testing.assert_allclose(
                *filled, 1e-8, 1e-10, equal_nan=False, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            index = next(index for index, (left, right) in pairs if left != right)
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def run_plans(
    spark: SparkSession, names: Sequence[str], data_dir: str
) -> dict[str, pa.Table]:
    """Run the named predefined queries concurrently, since small jobs mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return dict(
            zip(
                names,
                pool.map(lambda name: collect(PLANS[name](spark, data_dir)), names),
            )
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
