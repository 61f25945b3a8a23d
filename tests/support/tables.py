"""Helpers to build small test tables and compare results against reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from inspect import Parameter, Signature, signature
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimgraph.model import EDGE_SCHEMA, NODE_SCHEMA
from claimgraph.operators.graph import Graph
from claimgraph.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}

Rows = Iterable[Mapping | Sequence]


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_graph(spark: SparkSession, nodes: Rows, edges: Rows) -> Graph:
    return Graph(
        create_df(spark, NODE_SCHEMA, nodes), create_df(spark, EDGE_SCHEMA, edges)
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write the named input tables to ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


def _normalize_value(value):
    if isinstance(value, Mapping):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    records = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return Counter(map(_normalize_value, records))


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(sql, folder)
    actual, expected = bag(result_df), bag(rows)
    assert result_df.columns == columns
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), folder


def run_with_table_fixtures(*fixture_names: str) -> Callable:
    """Run a test concurrently for each named table fixture, passing the fixture as ``folder``.

    Query planning dominates the runtime of small jobs, so running them concurrently is much faster.
    """

    def decorator(test: Callable) -> Callable:
        def wrapper(**fixtures) -> None:
            folders = [fixtures.pop(name) for name in fixture_names]
            with ThreadPoolExecutor() as pool:
                list(pool.map(lambda folder: test(folder=folder, **fixtures), folders))

        names = [
            name for name in signature(test).parameters if name != "folder"
        ] + list(fixture_names)
        wrapper.__signature__ = Signature(
            [Parameter(name, Parameter.KEYWORD_ONLY) for name in names]
        )
        return wrapper

    return decorator
