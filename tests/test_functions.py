"""Tests for the column expressions, covering the edge cases that define their semantics."""

import sys

import pytest
from pyspark.sql.functions import expr

from claimgraph.functions import text
from claimgraph.functions.predicates import (
    ACTION_VERBS,
    CURATOR_LABELS,
    OUTCOME_RELATIONS,
)
from tests.support.tables import create_df

CELL = "cell"
ONE_HOP_QUERY = (
    "MATCH (h)-[r:RELATES_TO]->(t) WHERE toLower(t.name) CONTAINS 'x' RETURN h.name"
)


def evaluate(spark, expression, values):
    """Evaluate ``expression`` on each of ``values`` and return a dict of input to result."""
    df = create_df(spark, f"{CELL} string", [(value,) for value in values])
    return dict(df.select(CELL, expression).collect())


def test_strip_removes_only_unicode_whitespace(spark):
    chars = [chr(code) for code in (*range(0x3100), 0xFEFF, sys.maxunicode)]
    values = [
        fmt.format(char)
        for char in chars
        for fmt in ("{0}a", "a{0}", "{0}{0}", "a{0}b")
    ]
    assert evaluate(spark, text.strip(CELL), values) == {
        value: value.strip() for value in values
    }


def test_fold_lowercases_with_full_unicode_case_mapping(spark):
    values = [" İodine ", "ΟΔΟΣ", "ΣΑΣ ΣΑΣ", "STRAẞE", ""]
    assert evaluate(spark, text.fold(CELL), values) == {
        v: v.strip().lower() for v in values
    }


def test_null_if_missing_requires_exact_token_match(spark):
    non_missing = ["-", "none", "Null", "na", " NA", " "]
    actual = evaluate(
        spark, expr(text.null_if_missing(CELL)), [*text.MISSING_TOKENS, *non_missing]
    )
    assert actual == dict.fromkeys(text.MISSING_TOKENS) | dict(
        zip(non_missing, non_missing)
    )


def test_split_list_preserves_order_and_duplicates_and_drops_blanks(spark):
    expected = {
        "3| 2 ||3": ["3", "2", "3"],
        "a b\x1c|\u3000|\u200b": ["a b", "\u200b"],
        "5": ["5"],
        "|": [],
        "": [],
        None: [],
    }
    assert evaluate(spark, text.split_list(CELL), expected) == expected


def test_number_parsing_accepts_only_plain_ascii_digits(spark):
    decimals = dict.fromkeys(["3,20", ">3", "3.", ".5", "1e3", "٣", ""])
    decimals |= {" 3.20\n": 3.2, "007": 7.0}
    assert evaluate(spark, text.parse_decimal(CELL), decimals) == decimals
    integers = {" 1999 ": 1999, "000000001": 1} | dict.fromkeys(
        ["1234567890", "-1", "1.0", None]
    )
    assert evaluate(spark, text.parse_integer(CELL), integers) == integers


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            CURATOR_LABELS,
            {"marker/mechanism": "MARKER_MECHANISM", " Therapeutic ": "TREATS"}
            | dict.fromkeys(["therapeutic|marker/mechanism", None], "ASSOCIATED_WITH"),
        ),
        (
            OUTCOME_RELATIONS,
            dict.fromkeys(["Because of", "associated cause"], "CAUSES")
            | {"positive Association": "ASSOCIATED_WITH"}
            | dict.fromkeys(["linked to", "prediction", None], "LINKED_TO"),
        ),
        (
            ACTION_VERBS,
            dict.fromkeys(["decreases^phenotype", "inhibits"], "DECREASES")
            | {" Increases ^x": "INCREASES", "causes^": "CAUSES"}
            | dict.fromkeys(["affects^x", "a|increases^x", None], "ASSOCIATED_WITH"),
        ),
    ],
)
def test_maps_labels_to_predicates(spark, rules, expected):
    assert evaluate(spark, rules.predicate(CELL), expected) == expected
