"""Schemas and readers for a directory of Parquet tables, each named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from claimgraph import model
from claimgraph.catalog import SOURCES

SCHEMAS = {
    **{
        source.table: ", ".join(
            ["line_no bigint", *(f"{column} string" for column in source.columns)]
        )
        for source in SOURCES
    },
    "dump_records": (
        "record_no bigint, source string, file_no bigint, delivered_at timestamp, raw_text string"
    ),
    "triplet_feed": model.FEED_SCHEMA,
    "stored_nodes": model.NODE_SCHEMA,
    "stored_edges": model.EDGE_SCHEMA,
    "questions": model.QUESTION_SCHEMA,
    "model_replies": model.REPLY_SCHEMA,
    "graph_queries": model.GRAPH_QUERY_SCHEMA,
}


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without any transformation."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_constants_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Return one row per value. Union it with an aggregation's input to preserve empty groups."""
    return spark.sql("SELECT 0").select(explode(array(*map(lit, values))).alias(column))
