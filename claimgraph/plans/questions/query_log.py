"""Run a table of user- or model-written path queries, each with its own output columns."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, substring, unhex
from claimgraph.functions.text import join_list
from claimgraph.model import EDGE_KEY
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import prefiltered_join, skew_join
from claimgraph.operators.lookup import CONTEXT_ROWS
from claimgraph.operators.ranking import NO_LIMIT
from claimgraph.scratch import materialize, temporary_tables
from claimgraph.sources.ledger import replace_table

log = logging.getLogger(__name__)


def _digest(column: str) -> Column:
    return substring(unhex(sha2(column, 256)), 1, 16)


def _with_row_counts(queries: DataFrame, row_counts: DataFrame) -> DataFrame:
    return skew_join(
        queries, row_counts.select("pattern_id", "n_rows"), ["pattern_id"], "left"
    )
