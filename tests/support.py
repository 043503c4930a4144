"""Helpers shared by the tests."""

import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aislecast.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class JobRun:
    """The result and output directory of a job run."""

    frame: DataFrame
    table: pa.Table
    output_dir: Path

    @staticmethod
    def of(
        job: Callable,
        spark: SparkSession,
        data_dir: str,
        output_dir: Path,
        options: dict,
    ) -> "JobRun":
        """Run a job, passing only the options that its signature accepts."""
        job_options = {**options, "output_dir": str(output_dir)}
        job_params = inspect.signature(job).parameters
        result_df = job(
            spark,
            data_dir,
            **{
                name: value for name, value in job_options.items() if name in job_params
            },
        )
        return JobRun(result_df, result_df.toArrow(), output_dir)

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in the data directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return conn


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    conn = duckdb.connect()
    for name, schema in SCHEMAS.items():
        conn.execute(
            f"CREATE TABLE {name} ({schema.replace('array<bigint>', 'bigint[]')})"
        )
        for row in tables.get(name, ()):
            conn.execute(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(row))})", row
            )
        conn.execute(f"COPY {name} TO '{data_dir}/{name}.parquet'")
    return str(data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys),
        expected.sort_by(sort_keys),
        strict=True,
    ):
        _assert_same_values(name, actual_col, expected_col)


def read_report(output_dir: Path, name: str):
    return json.loads(max(output_dir.glob(f"reports/{name}/*/report.json")).read_text())


def export_files(output_dir: Path, name: str) -> list[Path]:
    """Return the sorted part files of an export's latest version."""
    return sorted(max(output_dir.glob(f"exports/{name}/*")).rglob("part-*"))


def read_export(output_dir: Path, name: str) -> pd.DataFrame:
    """Read an export's latest version as raw strings, as a downstream consumer would see it."""
    parts = [
        pd.read_csv(path, dtype=str, keep_default_na=False)
        for path in export_files(output_dir, name)
    ]
    return pd.concat(parts, ignore_index=True)


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name}: values differ"
