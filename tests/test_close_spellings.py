"""Fuzzy matching must not shuffle texts that only share a substring. All names are synthetic."""

from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from claimgraph.operators.edit_distance import find_fuzzy_matches
from tests.support import by_hand
from tests.support.metrics import measured_work
from tests.support.tables import bag, create_df


def collect_fuzzy_matches(spark, terms, texts):
    terms = create_df(spark, "term string", zip(terms))
    texts = create_df(spark, "text string", zip(texts))
    return bag(find_fuzzy_matches(terms, texts))


def generate_single_edits(word):
    splits = [
        (word[:i], word[i + n_deleted :])
        for i in range(len(word) + 1)
        for n_deleted in (0, 1)
    ]
    return {
        prefix + inserted + suffix
        for prefix, suffix in splits
        for inserted in ("", "🧪")
    }


def test_texts_sharing_only_a_suffix_are_not_shuffled(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(ascii_lowercase, k=18)) + " syndrome" for _ in range(20_000)
    ]
    terms = [f"#{text[1:]}" for text in texts[:50]]
    with measured_work(spark) as metrics:
        matches = collect_fuzzy_matches(spark, terms, texts)
    assert matches == bag((term, text, 1) for term, text in zip(terms, texts))
    assert metrics.rows_shuffled < len(texts) / 2


@pytest.mark.parametrize("broadcast_bytes", [2**24, -1])
def test_finds_edits_at_any_position_with_nulls_empty_strings_and_duplicates(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    terms = [f"é{ascii_lowercase}"[:length] for length in (*range(1, 12), 16, 27)]
    texts = sorted(
        {
            text
            for t in terms
            for variant in generate_single_edits(t)
            for text in generate_single_edits(variant)
        }
    )
    matches = collect_fuzzy_matches(
        spark, [*terms, *terms[:5], "", None], [*texts, *texts[:5], None]
    )
    assert "" in texts and matches == bag(by_hand.reference_fuzzy_matches(terms, texts))


def test_finds_all_pairs_when_many_names_share_unedited_segments(spark):
    names = ["".join(pair) + "tin" for pair in product("abcdefghijklmn", repeat=2)]
    assert collect_fuzzy_matches(spark, names, names) == bag(
        by_hand.reference_fuzzy_matches(names, names)
    )
