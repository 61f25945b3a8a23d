"""Node types, predicates and table schemas of the graph."""

from __future__ import annotations

from dataclasses import dataclass

CHEMICAL = "Chemical"
DISEASE = "Disease"
PHENOTYPE = "Phenotype"
NODE_TYPES = (CHEMICAL, DISEASE, PHENOTYPE)
OUTCOME_TYPES = (DISEASE, PHENOTYPE)

# Valid relations between the head and tail of a triplet.
PREDICATES = (
    "CAUSES",
    "TREATS",
    "ASSOCIATED_WITH",
    "INCREASES",
    "DECREASES",
    "LINKED_TO",
    "MARKER_MECHANISM",
)

EDGE_ENDPOINTS = ("head", "tail")

TRIPLET_SCHEMA = (
    "head string, head_id string, head_type string, predicate string, "
    "tail string, tail_id string, tail_type string, source string, "
    "pubmed_ids array<string>, direct_evidence string"
)
FEED_SCHEMA = (
    f"record_id bigint, received_at timestamp, produced_at timestamp, {TRIPLET_SCHEMA}"
)

NODE_SCHEMA = "ontology_id string, name string, node_type string"
EDGE_SCHEMA = (
    "head_ontology_id string, tail_ontology_id string, predicate string, source string, "
    "pubmed_ids array<string>"
)
NODE_KEY = ("ontology_id",)
EDGE_KEY = ("head_ontology_id", "tail_ontology_id", "predicate", "source")
NODE_PROPERTIES = ("ontology_id", "name", "node_type")
EDGE_PROPERTIES = ("predicate", "source")

QUESTION_SCHEMA = (
    "question_id bigint, asked_at timestamp, question string, "
    "term string, direction string, predicate string, source string, max_rows int"
)
REPLY_SCHEMA = "reply_id bigint, question_id bigint, replied_at timestamp, kind string, reply string"
GRAPH_QUERY_SCHEMA = "query_id bigint, query_text string, parameters array<struct<name:string,value:string>>"


def field_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string of the form ``"name type, name type"``."""
    return [field.split()[0] for field in schema.split(", ")]


TRIPLET_FIELDS = tuple(field_names(TRIPLET_SCHEMA))

DEFAULT_MAX_ROWS = 10


@dataclass(frozen=True)
class Lookup:
    """A query for edges whose ``direction`` endpoint contains ``term`` in its lowercased name.

    ``predicate`` and ``source`` are optional filters. ``max_rows=None`` disables the row limit.
    """

    term: str
    direction: str
    predicate: str | None = None
    source: str | None = None
    max_rows: int | None = DEFAULT_MAX_ROWS

    def __post_init__(self) -> None:
        if self.direction not in EDGE_ENDPOINTS:
            raise ValueError(
                f"direction must be one of {EDGE_ENDPOINTS}, not {self.direction!r}"
            )


# Few-shot example questions for the model, mapped to the lookups that answer them.
SAMPLE_LOOKUPS = {
    "Which chemicals cause alopecia?": Lookup("alopecia", "tail", "CAUSES"),
    "What diseases are associated with lead?": Lookup("lead", "head"),
    "Which chemicals treat diabetes?": Lookup("diabet", "tail", "TREATS"),
}
