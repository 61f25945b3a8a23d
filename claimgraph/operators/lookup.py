"""One-hop lookups: find the edges incident to nodes whose name contains a search term."""

from __future__ import annotations

from collections.abc import Callable, Collection
from copy import copy
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
)

from claimgraph.functions.text import join_list
from claimgraph.model import EDGE_KEY, EDGE_ENDPOINTS, Lookup
from claimgraph.operators.containment import containment_join
from claimgraph.operators.graph import Graph, select_endpoint_columns
from claimgraph.operators.joins import (
    TILE_SIDE,
    fits_broadcast,
    join_aggregates,
    probe_join,
    prefilter_by_key,
    prefilter_by_key_and_value,
    prefiltered_join,
    skew_join,
    union_all,
)
from claimgraph.operators.ranking import (
    NO_LIMIT,
    max_depth_per_bucket,
    add_row_numbers,
    top_k_per_group_by_depth,
)
from claimgraph.scratch import materialize, materialize_measured

CONTEXT_ROWS = 20
CONTEXT_FIELDS = ("head_name", "predicate", "tail_name", "source", "evidence")
MATCH_FIELDS = (
    "head_ontology_id",
    "head_name",
    "predicate",
    "tail_ontology_id",
    "tail_name",
    "source",
    "evidence",
)
MATCH_ORDER = (
    "head_name",
    "tail_name",
    "predicate",
    "source",
    "head_ontology_id",
    "tail_ontology_id",
)

# Up to this limit, the top matches of a single lookup are numbered in one task.
_SMALL_LIMIT_THRESHOLD = 10_000
# Up to this limit, it is cheaper to rank all results of a lookup than to count them separately.
_MAX_RANKED_RESULTS = 200
# Up to this limit, intermediate top-k pruning pays off. Larger results are ranked only once.
_MAX_TRIMMED_RESULTS = 1000
# If a node matches more terms than this, its edges are pruned before the join fans them out.
_FEW_TERMS_THRESHOLD = 8

TermMatcher = Callable[[DataFrame, DataFrame], DataFrame]


class NodeFinder(Protocol):
    """An index for looking up graph nodes without a full scan."""

    def containing(self, term: str) -> DataFrame: ...

    def with_ids(self, ids: DataFrame) -> DataFrame: ...


class EdgeFinder(Protocol):
    """An index for looking up the edges incident to given nodes without a full scan."""

    def covering(
        self, nodes: DataFrame, endpoint: str, edge_filter: Column
    ) -> DataFrame: ...


def name_contains(term: str) -> Column:
    """Return whether a node's lower-cased name contains ``term`` as a literal substring."""
    return lower("name").contains(term)


def nodes_with_terms(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``ontology_id`` and ``name`` of the nodes matching each distinct ``term``."""
    names = nodes.select("ontology_id", "name", lower("name").alias("text"))
    return containment_join(names, terms, "ontology_id").drop("text")


def match_edges(
    graph: Graph,
    lookup: Lookup,
    node_index: NodeFinder | None = None,
    edge_index: EdgeFinder | None = None,
) -> DataFrame:
    """Return the matches of one lookup in name order, numbered by ``row_no``.

    With a ``node_index``, only the endpoint nodes of the matching edges are read. With an
    ``edge_index``, only the matching edges are read.
    """
    near, far = (
        EDGE_ENDPOINTS if lookup.direction == "head" else reversed(EDGE_ENDPOINTS)
    )
    edge_filter = lit(True)
    for name, value in {"predicate": lookup.predicate, "source": lookup.source}.items():
        if value is not None:
            edge_filter &= col(name) == value
    # The planner cannot estimate a term's selectivity. On a large graph, materializing the filtered
    # rows gives it their size, so the edges and nodes are only scanned, not shuffled.
    skip_materialize = fits_broadcast(graph.nodes) and not (node_index or edge_index)
    maybe_materialize = (lambda df: df) if skip_materialize else materialize
    term = lookup.term
    matched_nodes = (
        node_index.containing(term)
        if node_index
        else graph.nodes.filter(name_contains(term))
    )
    hits = maybe_materialize(select_endpoint_columns(matched_nodes, near, "name"))
    edges = (
        edge_index.covering(hits, near, edge_filter)
        if edge_index
        else graph.edges.filter(edge_filter)
    )
    incident_edges = maybe_materialize(skew_join(edges, hits, [f"{near}_ontology_id"]))
    far_ids = incident_edges.selectExpr(f"{far}_ontology_id AS ontology_id")
    far_nodes = node_index.with_ids(far_ids) if node_index else graph.nodes
    named_edges = skew_join(
        incident_edges,
        select_endpoint_columns(far_nodes, far, "name"),
        [f"{far}_ontology_id"],
    )
    matches = named_edges.withColumn("evidence", join_list("pubmed_ids")).select(
        *MATCH_FIELDS
    )

    limit = NO_LIMIT if lookup.max_rows is None else max(lookup.max_rows, 0)
    if limit > _SMALL_LIMIT_THRESHOLD:
        numbered = add_row_numbers(matches, [], MATCH_ORDER, "row_no").filter(
            col("row_no") <= limit
        )
    else:
        top_matches = matches.orderBy(*MATCH_ORDER).limit(limit)
        numbered = top_matches.withColumn(
            "row_no", row_number().over(Window.orderBy(*MATCH_ORDER))
        )
    return numbered.selectExpr("bigint(row_no)", *MATCH_FIELDS)


def _search_key_sql(predicate: str = "predicate", source: str = "source") -> str:
    """Build SQL for a lookup's search key, which excludes its limit. The struct is null-safe."""
    return f"struct(term, direction, string({predicate}) AS predicate, string({source}) AS source)"


def _direction_case_sql(head_expr: str, tail_expr: str, alias: str) -> str:
    """Build SQL for a column whose value depends on the lookup direction."""
    return f"if(direction = 'head', {head_expr}, {tail_expr}) AS {alias}"


def _explode_search_keys(matches: DataFrame) -> DataFrame:
    """Explode each row into the four search keys it matches: with and without each filter."""
    search_keys = ", ".join(
        _search_key_sql(p, s) for p in ("predicate", "NULL") for s in ("source", "NULL")
    )
    return matches.selectExpr("*", f"explode(array({search_keys})) AS search")


class LookupBatch:
    """A table of lookups evaluated as one batch.

    ``lookups`` has ``term``, ``direction``, ``predicate``, ``source`` and ``max_rows``, where null
    means no filter or no limit; its other columns are passed through. A lookup without a term or a
    valid direction has no matches. Duplicate lookups are computed once, and the term-to-node
    matches are reused by every query on the batch.
    """

    def __init__(
        self, lookups: DataFrame, graph: Graph, match: TermMatcher = nodes_with_terms
    ):
        lookup_cols = ("term", "direction", "predicate", "source", "max_rows")
        self._passed_on = [name for name in lookups.columns if name not in lookup_cols]
        prepared = lookups.selectExpr(
            *self._passed_on,
            f"CASE WHEN term != '' AND direction IN {EDGE_ENDPOINTS} THEN {_search_key_sql()} END AS search",
            f"greatest(coalesce(max_rows, {NO_LIMIT}), 0) AS depth",
        )
        self._lookups, metrics = materialize_measured(
            prepared, deepest=max_depth_per_bucket()
        )
        self._deepest = metrics["deepest"]

        self._valid = self._lookups.filter("search IS NOT NULL")
        # Most terms have only one combination of filters. Carry it in ``sole`` to filter early.
        filters = struct("search.predicate", "search.source")
        sole_filters = when(F.min(filters) == F.max(filters), F.min(filters)).alias(
            "sole"
        )
        terms = self._valid.groupBy("search.term", "search.direction").agg(
            self._max_depth(), sole_filters
        )
        routes = terms.selectExpr(
            "term", "string(NULL) AS ontology_id", "array(direction) AS ends"
        )
        self._graph = graph.reached_by(routes)
        hits = match(self._graph.nodes, self._valid.select("search.term").distinct())
        hits = skew_join(hits, terms, ["term"])
        endpoint_window = Window.partitionBy("ontology_id", "direction")
        hits, metrics = materialize_measured(
            hits.withColumn("n_terms", count("*").over(endpoint_window)),
            most_terms=F.max("n_terms"),
        )
        self._most_terms = metrics["most_terms"] or 0
        self._hits = hits.withColumn("end", struct("ontology_id", "direction"))

    def within(self, subgraph: Graph) -> LookupBatch:
        """Restrict the batch to a subgraph, reusing the existing term matches."""
        return self._narrowed(
            subgraph,
            skew_join(self._hits, subgraph.nodes, ["ontology_id"], "left_semi"),
        )

    def matches(self) -> DataFrame:
        """Return each lookup's first ``max_rows`` matches in name order, numbered by ``row_no``."""
        is_deep = col("depth") > _MAX_TRIMMED_RESULTS
        parts = []
        if large_depths := {
            depth for depth in self._deepest if depth > _MAX_TRIMMED_RESULTS
        }:
            parts.append(self._deep_matches(is_deep, large_depths))
        if small_depths := set(self._deepest or [1]) - large_depths:
            lookups = self._valid.filter(~is_deep)
            parts.append(
                prefiltered_join(
                    self._first_matches(lookups, max(small_depths)), lookups, "search"
                )
            )
        results = union_all(parts).filter("row_no <= depth")
        return results.select(*self._passed_on, "row_no", *MATCH_FIELDS)

    def contexts(self) -> DataFrame:
        """Return every lookup with its result count ``n_results`` and top matches ``context``."""
        entry = struct("row_no", struct(*CONTEXT_FIELDS).alias("match"))
        top_entries = sort_array(
            collect_list(when(col("row_no") <= CONTEXT_ROWS, entry))
        )
        # Terms with a large limit are counted separately, so only their context rows are ranked.
        is_deep = col("depth") > _MAX_RANKED_RESULTS
        depth = when(is_deep, CONTEXT_ROWS).otherwise(col("depth"))
        lookups, hits = (
            df.withColumn("depth", depth) for df in (self._valid, self._hits)
        )
        shallow_batch = self._narrowed(self._graph, hits)
        n_found = count("row_no")
        results = shallow_batch._first_matches(
            lookups, _MAX_RANKED_RESULTS, shown=CONTEXT_ROWS
        )
        if max(self._deepest, default=0) > _MAX_RANKED_RESULTS:
            deep_batch = self._narrowed(self._graph, self._hits.filter(is_deep))
            results = union_all([results, deep_batch._search_counts()])
            n_found = coalesce(F.max("n_matches"), n_found)
        aggregates = top_entries["match"].alias("context"), n_found.alias("n_found")
        return join_aggregates(
            self._lookups, results, "search", *aggregates
        ).selectExpr(
            *self._passed_on,
            "least(coalesce(n_found, 0), depth) AS n_results",
            f"slice(coalesce(context, array()), 1, int(least(depth, {CONTEXT_ROWS}))) AS context",
        )

    def match_counts(self) -> DataFrame:
        """Return every lookup with its total match count ``n_matches``, ignoring its limit."""
        with_counts = skew_join(
            self._lookups, self._search_counts(), ["search"], "left"
        )
        return with_counts.selectExpr(
            *self._passed_on, "coalesce(n_matches, 0) AS n_matches"
        )

    def funnel(self) -> DataFrame:
        """Return every lookup with ``is_valid`` and its count at each stage, ignoring its limit.

        ``n_nodes`` counts the nodes that match the term, ``n_edges`` their edges, and ``n_matches``
        the edges that also pass the filters.
        """
        n_matches = materialize(self._search_counts())
        n_edges = n_matches.filter(
            "search.predicate IS NULL AND search.source IS NULL"
        ).selectExpr("search.term", "search.direction", "n_matches AS n_edges")
        n_nodes = self._hits.groupBy("term", "direction").agg(
            count("*").alias("n_nodes")
        )
        term_counts = n_nodes.join(n_edges, ["term", "direction"], "left")

        lookups = self._lookups.select("*", "search.term", "search.direction")
        lookups = skew_join(lookups, term_counts, ["term", "direction"], "left")
        return skew_join(lookups, n_matches, ["search"], "left").selectExpr(
            *self._passed_on,
            "search IS NOT NULL AS is_valid",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_nodes", "n_edges", "n_matches")
            ),
        )

    def _narrowed(self, graph: Graph, hits: DataFrame) -> LookupBatch:
        batch = copy(self)
        batch._graph, batch._hits = graph, hits
        return batch

    @staticmethod
    def _max_depth(limit: int = NO_LIMIT) -> Column:
        return expr(f"least(max(depth), {limit}) AS depth")

    def _edges_at(
        self, hits: DataFrame, *extra_cols: str, filtered: bool = True
    ) -> DataFrame:
        """Return a superset of the edges incident to each ``end`` in ``hits``, once per endpoint.

        If ``filtered``, edges whose predicate no term at that endpoint requests may be dropped.
        """
        bidirectional_edges = self._graph.edges.withColumn(
            "direction", explode(lit(list(EDGE_ENDPOINTS)))
        )
        near_id_sql = _direction_case_sql(
            "head_ontology_id", "tail_ontology_id", "ontology_id"
        )
        edges = bidirectional_edges.selectExpr(
            f"struct({near_id_sql}, direction) AS end",
            _direction_case_sql(
                "tail_ontology_id", "head_ontology_id", "far_ontology_id"
            ),
            "predicate",
            "source",
            *extra_cols,
        )
        far_nodes = select_endpoint_columns(self._graph.nodes, "far", "name")
        if filtered:
            edges = prefilter_by_key_and_value(
                edges, hits.select("end", "sole.predicate"), "end", "predicate"
            )
        else:
            edges = prefilter_by_key(edges, hits, "end")
        return skew_join(edges, far_nodes, ["far_ontology_id"])

    def _search_counts(self) -> DataFrame:
        edges = self._edges_at(self._hits, filtered=False)
        node_counts = edges.groupBy("end", "predicate", "source").count()
        term_counts = prefiltered_join(
            node_counts, self._hits.select("end", "term", "direction"), "end"
        )
        return (
            _explode_search_keys(term_counts)
            .groupBy("search")
            .agg(F.sum("count").alias("n_matches"))
        )

    @staticmethod
    def _by_term(edges: DataFrame, hits: DataFrame, *extra_cols: str) -> DataFrame:
        """Join ``edges`` to the terms matched at their ``end``, adding each term's ``depth``.

        A term with ``sole`` filters gets only the edges that pass them.
        """
        joined = prefiltered_join(
            edges, hits.select("end", "name", "term", "depth", "sole"), "end"
        )
        for name in ("predicate", "source"):
            joined = joined.filter(f"sole.{name} IS NULL OR sole.{name} = {name}")
        return joined.select("*", "end.*").selectExpr(
            *("term", "direction", "depth", "sole", "predicate", "source", *extra_cols),
            _direction_case_sql("ontology_id", "far_ontology_id", "head_ontology_id"),
            _direction_case_sql("far_ontology_id", "ontology_id", "tail_ontology_id"),
            _direction_case_sql("name", "far_name", "head_name"),
            _direction_case_sql("far_name", "name", "tail_name"),
        )

    def _trimmed_matches(
        self, hits: DataFrame, bucket_depths: Collection[int]
    ) -> DataFrame:
        """Apply ``_by_term`` to only the top edges per endpoint, predicate and source."""
        depths = hits.groupBy("end").agg(self._max_depth())
        # Within each group, the match order reduces to the order of the far endpoints.
        top_edges = top_k_per_group_by_depth(
            skew_join(self._edges_at(hits), depths, ["end"]),
            ["end", "predicate", "source"],
            ["far_name", "far_ontology_id"],
            bucket_depths,
        )
        matches = self._by_term(materialize(top_edges.drop("depth")), hits, "place")
        return matches.filter("place <= depth").drop("place")

    def _leading_matches(self, bucket_depths: Collection[int]) -> DataFrame:
        """Return the top matches per term, predicate and source, capped by ``bucket_depths``.

        Rows flagged ``is_sole`` are already the final top matches of their ``search``.
        """
        hits = self._hits.withColumn("depth", least("depth", lit(max(bucket_depths))))
        has_many_terms = col("n_terms") > _FEW_TERMS_THRESHOLD
        high_fanout_hits = hits.filter(has_many_terms)
        low_fanout_hits = hits.filter(~has_many_terms)
        matches = self._by_term(self._edges_at(low_fanout_hits), low_fanout_hits)
        if self._most_terms > _FEW_TERMS_THRESHOLD:
            matches = matches.unionByName(
                self._trimmed_matches(high_fanout_hits, bucket_depths)
            )
        search_sql = f"if(sole IS NULL, {_search_key_sql()}, {_search_key_sql('sole.predicate', 'sole.source')}) search"
        matches = matches.selectExpr(
            search_sql, "sole IS NOT NULL AS is_sole", "depth", *MATCH_ORDER
        )
        return materialize(
            top_k_per_group_by_depth(
                matches, ["search"], MATCH_ORDER, bucket_depths, "row_no"
            )
        )

    def _deep_matches(
        self, is_deep: Column, bucket_depths: Collection[int]
    ) -> DataFrame:
        """Join the lookups with large limits to the matches of their searches.

        Most of these matches are kept, so their evidence is included from the start. As long as
        there are few such lookups, the matches are shuffled only for sorting.
        """
        lookups = materialize(self._valid.filter(is_deep))
        hits = self._hits.filter(is_deep)
        searches, metrics = materialize_measured(
            lookups.groupBy("search").agg(
                self._max_depth(), count("*").alias("n_lookups")
            ),
            most_alike=F.max("n_lookups"),
        )
        matches = self._by_term(self._edges_at(hits, "pubmed_ids"), hits, "pubmed_ids")
        matches = matches.withColumn("evidence", join_list("pubmed_ids"))
        candidates = prefilter_by_key(
            _explode_search_keys(matches).select("search", *MATCH_FIELDS),
            searches,
            "search",
        )
        requested = probe_join(candidates, searches.drop("n_lookups"), ["search"])
        top_matches = top_k_per_group_by_depth(
            requested, ["search"], MATCH_ORDER, bucket_depths, "row_no"
        ).drop("depth")
        if (metrics["most_alike"] or 0) > TILE_SIDE:
            return prefiltered_join(top_matches, lookups, "search")
        return probe_join(top_matches, lookups, ["search"])

    def _first_matches(
        self, lookups: DataFrame, limit: int, shown: int = NO_LIMIT
    ) -> DataFrame:
        """Return the top matches of each search in ``lookups``, and possibly of other searches.

        To limit fan-out, hub edges are pruned before the join to terms, and term matches before the
        join to searches. Evidence is joined only to the top matches. Rows ranked beyond ``shown``
        may have only ``search`` and ``row_no`` populated.
        """
        bucket_depths = {min(depth, limit) for depth in self._deepest or [1]}
        searches = lookups.groupBy("search").agg(self._max_depth(limit))
        term_matches = self._leading_matches(bucket_depths)
        multi_search_matches = term_matches.filter("NOT is_sole").select(
            "search.term", "search.direction", *MATCH_ORDER
        )
        candidates = _explode_search_keys(multi_search_matches).select(
            "search", *MATCH_ORDER
        )
        requested = prefiltered_join(candidates, searches, "search")
        ranked = top_k_per_group_by_depth(
            requested, ["search"], MATCH_ORDER, bucket_depths, "row_no"
        )
        top_matches = ranked.unionByName(term_matches.filter("is_sole").drop("is_sole"))

        edge_key = struct(*EDGE_KEY).alias("edge")
        top_matches = top_matches.select(
            "search", "row_no", "head_name", "tail_name", edge_key
        )
        evidence = self._graph.edges.select(
            edge_key, join_list("pubmed_ids").alias("evidence")
        )
        count_only_parts = []
        if not fits_broadcast(evidence):
            top_matches = materialize(top_matches)
            is_shown = col("row_no") <= shown
            top_matches, count_only_parts = top_matches.filter(is_shown), [
                top_matches.filter(~is_shown)["search", "row_no"]
            ]
            evidence = prefilter_by_key(evidence, top_matches, "edge")
        with_evidence = (
            skew_join(top_matches, evidence, ["edge"])
            .select("*", "edge.*")
            .drop("edge")
        )
        return union_all([with_evidence, *count_only_parts])
