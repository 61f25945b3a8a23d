"""Export triplets and graphs as CSV and JSON Lines for downstream tools.

Each export is written to a new numbered folder, and the latest committed export supersedes earlier
ones. If a run fails midway, the previous export remains current.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from claimgraph import files
from claimgraph.functions.text import join_list
from claimgraph.model import TRIPLET_FIELDS, TRIPLET_SCHEMA
from claimgraph.operators.graph import Graph, join_endpoints
from claimgraph.operators.tally import StageCounters
from claimgraph.scratch import materialize, release
from claimgraph.sources.csv_records import split_records
from claimgraph.sources.ledger import (
    list_committed_writes,
    mark_committed,
    allocate_write_folder,
)

log = logging.getLogger(__name__)

CSV_FIELDS = tuple(name for name in TRIPLET_FIELDS if name != "direct_evidence")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes the first field if it starts with the comment character ("#" by default).
    # Use a carriage return instead, since fields containing one are quoted anyway.
    "comment": "\r",
}
_TYPED_HEADERS = {
    "ontology_id": "ontology_id:ID",
    "head_ontology_id": ":START_ID",
    "tail_ontology_id": ":END_ID",
    "type": ":TYPE",
    "pubmed_ids": "pubmed_ids:string[]",
}


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed export under ``folder``."""
    writes = list_committed_writes(spark, folder)
    if not writes:
        raise FileNotFoundError(f"no finished export under {folder}")
    return writes[-1].path


def _write_export(
    df: DataFrame, folder: str, file_format: str, options: Mapping[str, object]
) -> str:
    path = allocate_write_folder(df.sparkSession, folder, "export").path
    df.write.options(**options).save(path, file_format)
    mark_committed(df.sparkSession, path)
    return path


def write_csv(triplets: DataFrame, folder: str, *extra_columns: str) -> str:
    """Export ``CSV_FIELDS`` and any ``extra_columns`` as CSV with a header and minimal quoting."""
    flat_df = triplets.withColumn("pubmed_ids", join_list("pubmed_ids")).select(
        *CSV_FIELDS, *extra_columns
    )
    return _write_export(flat_df, folder, "csv", _CSV_OPTIONS)


def write_json(triplets: DataFrame, folder: str) -> str:
    """Export every column of ``triplets`` as JSON Lines, including null fields."""
    return _write_export(triplets, folder, "json", {"ignoreNullFields": False})


def _to_quoted_csv_lines(df: DataFrame) -> DataFrame:
    """Format rows as fully quoted CSV lines, starting each partition with an unquoted header."""
    quote = lit('"')
    escaped_fields = (replace(df[name], quote, lit('""')) for name in df.columns)
    records = df.select(
        concat(quote, array_join(array(*escaped_fields), '","', ""), quote)
    )
    # Append a null placeholder row so that an empty table still produces a file with a header.
    records = records.union(df.sparkSession.sql("SELECT NULL")).toDF("record")
    header = when(col("row") % 2**33 == 0, ",".join(df.columns))
    numbered_df = records.withColumn("row", monotonically_increasing_id())
    return numbered_df.select(concat_ws("\n", header, "record"))


def write_graph_csv(
    graph: Graph, folder: str, typed_headers: bool = False
) -> dict[str, str]:
    """Export ``nodes`` and ``relationships`` for bulk import into a graph database.

    PubMed IDs are delimited by ``|``. Importers reject dangling edges, so edges with a missing
    endpoint are written to ``rejects``. ``typed_headers`` annotates column names with their roles,
    as some importers require. Logs the row counts of the three outputs and returns their paths.
    """
    flagged_nodes = graph.nodes.withColumn("is_node", lit(True))
    edges = join_endpoints(
        graph.edges, flagged_nodes, flagged_nodes, "is_node", how="left"
    ).select(
        "head_ontology_id",
        "tail_ontology_id",
        lit("RELATES_TO").alias("type"),
        "predicate",
        "source",
        join_list("pubmed_ids").alias("pubmed_ids"),
        expr("coalesce(head_is_node AND tail_is_node, false) AS whole"),
    )
    edges = materialize(edges)
    outputs = {
        "nodes": graph.nodes,
        "relationships": edges.filter("whole").drop("whole"),
        "rejects": edges.filter("NOT whole").drop("whole"),
    }
    counters, paths = StageCounters(), {}
    for name, df in outputs.items():
        df = df.withColumnsRenamed(_TYPED_HEADERS if typed_headers else {})
        lines = _to_quoted_csv_lines(counters.count(df, **{name: True}))
        paths[name] = _write_export(
            lines, f"{folder}/{name}", "text", {"maxRecordsPerFile": 0}
        )
    log.info("exported to %s: %s", folder, counters.result())
    release(edges)
    return paths


def read_json(
    spark: SparkSession, folder: str, schema: str = TRIPLET_SCHEMA
) -> DataFrame:
    """Read the triplets from the current JSON export, failing on malformed records."""
    return spark.read.json(
        files.literal(get_current_export_path(spark, folder)), schema, mode="FAILFAST"
    )


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text of each data record in the current CSV export as ``csv_record``."""
    records = split_records(
        spark, [files.literal(get_current_export_path(spark, folder))], comments=False
    )
    return records.filter("record_no > 1").selectExpr("record AS csv_record")
