"""Helpers for building small tables and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SQL_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def data_folder(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_rows(path: Path | str, table: str, rows: Iterable[Sequence | dict]) -> str:
    """Write tuples or dicts to one Parquet file with the table's schema. Missing dict keys become nulls."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(folder: Path, **rows: Iterable[Sequence | dict]) -> str:
    """Write every table to `folder` and return its path. Tables not given in `rows` are written empty."""
    for table in SCHEMAS:
        write_rows(table_path(str(folder), table), table, rows.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_csv_folder(folder: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a folder in file name order, without Spark."""
    rows = []
    for part in sorted(Path(folder).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
            )
        schema = [
            (name, dtype.lower())
            for name, dtype, *_ in connection.execute(f"DESCRIBE ({sql})").fetchall()
        ]
        return [
            (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in schema
        ], connection.execute(sql).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that two multisets of rows are equal. Floats may differ by `tolerance`, relative or absolute."""

    def sort_key(row: Sequence) -> tuple:
        floats = [
            (math.isnan(value), round(value, 6))
            for value in row
            if isinstance(value, float)
        ]
        return [
            repr(None if isinstance(value, float) else (value,)) for value in row
        ], floats

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            ) or repr(left) == repr(right)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), rows, tolerance=1e-8)


def pairwise_auc(labelled_scores: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative. Return None if either class is absent."""
    rows = list(labelled_scores)
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
