"""Query and answer prompts. Input values are concatenated, never used as format strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    create_map,
    format_string,
    lit,
    to_json,
    transform,
    zip_with,
)

from claimgraph.model import NODE_TYPES, PREDICATES, SAMPLE_LOOKUPS, Lookup

# Answer prompt template; <Q> is the placeholder for the question and <R> for the retrieved rows.
ANSWER_TEMPLATE = (
    "You are a helpful biomedical research assistant.\n\n"
    "A user asked: <Q>\n\n"
    "The knowledge graph returned these results:\n<R>\n\n"
    "Write a clear, concise answer based only on these results. \n"
    "For each finding mention the PubMed evidence if available.\n"
    "If no results were found, say so clearly.\n"
)


def lookup_as_query(lookup: Lookup) -> str:
    """Render a lookup as a one-hop Cypher query that ``one_hop_query`` can parse."""
    match_alias, return_alias = ("h", "t") if lookup.direction == "head" else ("t", "h")
    filters = {"predicate": lookup.predicate, "source": lookup.source}
    conditions = [f"toLower({match_alias}.name) CONTAINS '{lookup.term}'"]
    conditions += [f"r.{name} = '{value}'" for name, value in filters.items() if value]
    return_items = [
        f"{return_alias}.name",
        *([] if lookup.predicate else ["r.predicate"]),
        "r.pubmed_ids",
    ]
    limit_clause = "" if lookup.max_rows is None else f" LIMIT {lookup.max_rows}"
    return (
        f"MATCH (h)-[r:RELATES_TO]->(t) WHERE {' AND '.join(conditions)} "
        f"RETURN {', '.join(return_items)}{limit_clause}"
    )


QUERY_PREAMBLE = "\n\n".join(
    [
        "Translate a question about chemicals and their health effects into one Cypher query.",
        f"Every node has a name and a node_type ({', '.join(NODE_TYPES)}). A RELATES_TO "
        "relationship runs from a chemical h to an outcome t and carries predicate, pubmed_ids "
        f"and source. The predicate is one of {', '.join(PREDICATES)}.",
        "Keep to the shape of these examples, and write the search term in lower case.",
        *(
            f"Question: {question}\nCypher: {lookup_as_query(lookup)}"
            for question, lookup in SAMPLE_LOOKUPS.items()
        ),
        "Reply with the query only, without explanation or markdown.",
    ]
)


def build_query_prompt(question: Column | str) -> Column:
    """Build the few-shot prompt that asks a model for a graph query."""
    return concat(lit(f"{QUERY_PREAMBLE}\nQuestion: "), question, lit("\nCypher:"))


def rows_to_json(column_names: Column | str, rows: Column | str) -> Column:
    """Serialize rows as a JSON array of objects. Unlike a map, this allows duplicate keys."""

    def to_json_member(name: Column, value: Column) -> Column:
        return btrim(to_json(create_map(name, value)), lit("{}"))

    def to_json_object(row: Column) -> Column:
        return format_string(
            "{%s}", array_join(zip_with(column_names, row, to_json_member), ",")
        )

    return format_string("[%s]", array_join(transform(rows, to_json_object), ","))


def build_answer_prompt(question: Column | str, results_json: Column) -> Column:
    """Build the prompt that asks a model for an answer with citations from ``results_json``."""
    prefix, rest = ANSWER_TEMPLATE.split("<Q>")
    middle, suffix = rest.split("<R>")
    return concat(lit(prefix), question, lit(middle), results_json, lit(suffix))
