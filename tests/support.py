"""Helpers for building inputs and comparing results."""

import io
import math
import os
import zipfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtoll.sources.tables import SCHEMAS
from airtoll.storage import batches


def write_rows(data_dir, table: str, rows: list[dict], part: int = 0) -> None:
    """Write rows as one Parquet part file of a table in the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path = Path(data_dir, f"{table}.parquet", f"part-{part}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def publish(
    directory: Path, year: int, content: str | bytes, mtime: int = 1000
) -> None:
    """Write an annual archive with the given mtime. Text is zipped; bytes are written as is."""
    path = directory / f"annual_aqi_by_county_{year}.zip"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        make_zip(("a.csv", content)) if isinstance(content, str) else content
    )
    os.utime(path, (mtime, mtime))


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in the data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def collect_rows(table) -> list[dict]:
    """Return the rows of a DataFrame, Arrow table or list as a list of dicts."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def _sort_key(value):
    if isinstance(value, list):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row and column order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    # Sort by non-float columns first so rounding errors cannot misalign the rows.
    columns = sorted(
        expected[0], key=lambda c: any(isinstance(r[c], float) for r in expected)
    )

    def sort_rows(rows: list[dict]) -> list[list]:
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"


def pairwise_auc(labels, scores) -> float:
    """Compute a reference ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    difference = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((difference > 0).mean() + (difference == 0).mean() / 2)


def read_text_lines(directory) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_marker(part_of_path: str):
    """Simulate a crash after a batch is written but before its commit marker is created."""
    create_marker = batches.create_marker

    def create_marker_or_crash(spark, path: str) -> None:
        if part_of_path in path:
            raise SimulatedCrash(path)
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "create_marker", create_marker_or_crash)
        yield
