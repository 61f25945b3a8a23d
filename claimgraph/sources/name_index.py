"""An inverted trigram index for substring search on node names.

A name can contain a term only if it contains all of the term's trigrams. A search intersects the
posting lists of the term's rarest trigrams, fetches the candidate nodes, and checks only their
names. That final check makes extra postings harmless, as long as every stored node is indexed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, length, size

from claimgraph.jvm import estimate_size_bytes
from claimgraph.operators.joins import probe_join, skew_join
from claimgraph.operators.lookup import name_contains
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.sources.ledger import Ledger, list_committed_writes
from claimgraph.sources.tables import create_constants_df

GRAM_SIZE = 3
_GRAMS_PER_SEARCH = 3


def _extract_ngrams(df: DataFrame, text_expr: str, key: str) -> DataFrame:
    """Return one row per ``key`` and distinct ``gram`` of ``text_expr``, with the count ``n_grams``."""
    chars_sql = ", ".join(f"letters[at + {offset}]" for offset in range(GRAM_SIZE))
    ngrams_sql = f"transform(sequence(0, size(letters) - {GRAM_SIZE}), at -> concat({chars_sql}))"
    # Use explode_outer: for explode, Spark infers a filter that would also extract n-grams from short texts.
    return (
        df.selectExpr(key, f"split({text_expr}, '') AS letters")
        .filter(size("letters") >= GRAM_SIZE)
        .selectExpr(key, f"array_distinct({ngrams_sql}) AS grams")
        .selectExpr("explode_outer(grams) AS gram", key, "size(grams) AS n_grams")
    )


def _build_postings(nodes: DataFrame) -> DataFrame:
    # Materialize: exploded rows are estimated at their input's size and would skip the global sort.
    return materialize(
        _extract_ngrams(nodes, "lower(name)", "ontology_id").drop("n_grams")
    )


def _count_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("gram").agg(count("*").alias("n_names"))


class NameIndex:
    """A trigram index over ``nodes``, stored as ``postings`` and ``counts`` tables in ``folder``."""

    def __init__(self, nodes: Ledger, folder: str):
        spark, self._nodes = nodes.spark, nodes
        postings_schema = "gram string, ontology_id string"
        self.postings = Ledger(spark, f"{folder}/postings", postings_schema, ["gram"])
        self.counts = Ledger(
            spark, f"{folder}/counts", "gram string, n_names bigint", ["gram"]
        )
        self.tables = (self.postings, self.counts)

    def is_built(self) -> bool:
        return bool(list_committed_writes(self.postings.spark, self.postings.path))

    def build(self) -> DataFrame:
        """Rebuild the index from all nodes and return the name count ``n_names`` per ``gram``."""
        return self.counts.replace(
            _count_postings(self.postings.replace(_build_postings(self._nodes.read())))
        )

    def add(self, nodes: DataFrame) -> None:
        """Index ``nodes``. Call before storing them, so that a failure in between leaves none unindexed."""
        self.counts.append(
            _count_postings(self.postings.append(_build_postings(nodes)))
        )

    def with_ids(self, ids: DataFrame) -> DataFrame:
        """Return the nodes whose ``ontology_id`` is in ``ids``, which should be materialized."""
        return self._nodes.read_keys(ids)

    def candidates(self, terms: DataFrame) -> DataFrame | None:
        """Return candidate (``term``, ``ontology_id``) pairs, a superset of the true matches.

        Returns None if a full scan of the names is no more expensive: when a term is shorter than
        ``GRAM_SIZE``, or the number of postings to read exceeds the node table's size in bytes
        (a scan does one lookup per byte).
        """
        terms, metrics = materialize_measured(
            terms, short=count_if(length("term") < GRAM_SIZE)
        )
        if metrics["short"]:
            return None
        grams = materialize(_extract_ngrams(terms, "term", "term"))
        counts = (
            self.counts.read_keys(grams)
            .groupBy("gram")
            .agg(expr("sum(n_names) AS n_names"))
        )
        grams_with_counts = skew_join(grams, counts, ["gram"], "left").fillna(
            {"n_names": 0}
        )
        rarest_grams, metrics = materialize_measured(
            top_k_per_group(
                grams_with_counts, ["term"], ["n_names", "gram"], _GRAMS_PER_SEARCH
            ),
            n=F.sum("n_names"),
        )
        if (metrics["n"] or 0) > estimate_size_bytes(self._nodes.read()):
            return None
        matched_postings = probe_join(
            self.postings.read_keys(rarest_grams).distinct(), rarest_grams, ["gram"]
        )
        match_counts = matched_postings.groupBy(
            "term", "ontology_id", "n_grams"
        ).count()
        candidates_df = match_counts.filter(
            f"count = least(n_grams, {_GRAMS_PER_SEARCH})"
        )
        return candidates_df.select("term", "ontology_id")

    def containing(self, term: str) -> DataFrame:
        """Return the nodes whose lowercased name contains ``term``.

        Terms shorter than ``GRAM_SIZE`` require a full scan.
        """
        candidates_df = self.candidates(
            create_constants_df(self._nodes.spark, "term", [term])
        )
        nodes = (
            self._nodes.read()
            if candidates_df is None
            else self.with_ids(materialize(candidates_df))
        )
        return nodes.filter(name_contains(term))
