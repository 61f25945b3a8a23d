"""Map each dump's free-form relation labels to canonical predicates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substring_index,
    try_element_at,
    when,
)

from claimgraph.functions.text import fold


@dataclass(frozen=True)
class LabelRules:
    """Rules that map one dump's relation labels to predicates.

    A label must match a key of ``words`` exactly or, with ``by_substring``, contain one; the first
    matching key is used. With ``cut_at``, the label is the text before that delimiter.
    """

    words: Mapping[str, str]
    default: str
    by_substring: bool = False
    cut_at: str | None = None

    def label(self, raw_label: Column | str) -> Column:
        """Extract the part of a field that determines the predicate, stripped and lowercased."""
        return fold(
            substring_index(raw_label, self.cut_at, 1) if self.cut_at else raw_label
        )

    def named_predicate(self, label: Column) -> Column:
        """Return the predicate mapped to ``label``, or null if no rule matches."""
        if self.by_substring:
            return coalesce(
                *(when(label.contains(w), p) for w, p in self.words.items())
            )
        predicate_map = create_map(
            *(lit(text) for rule in self.words.items() for text in rule)
        )
        return try_element_at(predicate_map, label)

    def predicate(self, raw_label: Column | str) -> Column:
        """Return the predicate for a raw label, or the default if it is null or unknown."""
        return coalesce(self.named_predicate(self.label(raw_label)), lit(self.default))


# Label-to-predicate mappings for the three dumps.
CURATOR_LABELS = LabelRules(
    {"marker/mechanism": "MARKER_MECHANISM", "therapeutic": "TREATS"},
    default="ASSOCIATED_WITH",
)
OUTCOME_RELATIONS = LabelRules(
    {
        "cause": "CAUSES",
        "associated": "ASSOCIATED_WITH",
        "association": "ASSOCIATED_WITH",
        "link": "LINKED_TO",
    },
    default="LINKED_TO",
    by_substring=True,
)
ACTION_VERBS = LabelRules(
    {
        "increases": "INCREASES",
        "decreases": "DECREASES",
        "inhibits": "DECREASES",
        "causes": "CAUSES",
        "affects": "ASSOCIATED_WITH",
        "associated": "ASSOCIATED_WITH",
    },
    default="ASSOCIATED_WITH",
    cut_at="^",
)
