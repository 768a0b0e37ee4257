"""Build small input tables, query them with DuckDB, and compare results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from careerlake import catalog
from careerlake.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
MONDAY = datetime(2025, 1, 6, 8)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def after(**duration) -> datetime:
    return MONDAY + timedelta(**duration)


def to_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    fields = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(", ")
    ]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def frame(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        to_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_inputs(folder: Path, **tables) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def record(player_id: str, **fields) -> dict:
    return {
        "player_id": player_id,
        "name": player_id,
        "url": "u",
        "scraped_at": MONDAY,
        **fields,
    }


def change(
    change_id: int, player_id: str, hours: float = 0, deleted=False, **fields
) -> dict:
    timestamps = {"changed_at": after(hours=hours), "received_at": after(hours=hours)}
    payload = {"player_id": player_id} if deleted else record(player_id, **fields)
    return {"change_id": change_id, "deleted": deleted, **timestamps, **payload}


def player_url(player_id: str) -> str:
    return f"https://stats.example/players/{player_id[:1].lower()}/{player_id}.html"


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, registering the Parquet tables in `folder` whose names appear in it."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows are equal in any order. NaN equals NaN, and doubles may differ by `tolerance`."""
    actual, expected = (
        sorted(
            collect_tuples(data) if isinstance(data, DataFrame | pa.Table) else data,
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, job_name: str, folder: str) -> None:
    actual = result_df.toArrow()
    expected = run_duckdb(folder, catalog.render_sql(job_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
