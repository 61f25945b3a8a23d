"""Tests for the prefix trie against a trie built by insertion. All chat turns are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimgraph.llm import centroid_rollup
from claimgraph.llm.centroid_rollup import compute_subtree_sums
from claimgraph.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    group_conversation_turns,
    generate_text,
    build_trie_rows,
)
from tests.support.tables import bag, create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_trie_nodes(trie):
    return bag(with_end_digests(trie).drop("node", "parent"))


@pytest.fixture
def splits(monkeypatch):
    """Record the largest component's mass before each level of join-based splitting."""
    max_masses = []
    original_split = centroid_rollup._split

    def spy_split(nodes_df, large_components_df, *args):
        max_masses.append(large_components_df.agg(F.max("whole")).first()[0])
        return original_split(nodes_df, large_components_df, *args)

    monkeypatch.setattr(centroid_rollup, "_split", spy_split)
    return max_masses


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 9), st.integers(-9, 9)), min_size=1
    )
)
def test_computes_subtree_sums_for_in_memory_forest(nodes):
    parents = [
        max(node - parent_offset, 0) for node, (parent_offset, _, _) in enumerate(nodes)
    ]
    node_values = np.array([node[1:] for node in nodes])
    sums = node_values.copy()
    for node, parent in reversed(list(enumerate(parents))):
        if parent != node:
            sums[parent] += sums[node]
    assert (
        compute_subtree_sums(np.array(parents), sums[:, 0], node_values) == sums
    ).all()


def test_handles_edge_cases_and_heavily_duplicated_conversation(spark):
    rows = [(n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (30, 1, "b", "tie"),
        (30, 1, "a", "z"),
        (30, 1, "a", "y"),
        (30, None, None, None),
    ]
    rows += [
        (31, 5, "", ""),
        (31, 6, "a", "y"),
        (31, 6, "a", "y"),
        (None, 0, "user", "no id"),
    ]
    rows += [
        (32, 0, "a b", "c"),
        (33, 0, "a", "b c"),
        (34, 0, "u", "x"),
        (34, 1, "u", "y"),
    ]
    rows += [(35, 0, "u", "y"), (35, 1, "u", "x")]
    rows += [
        (40 + n, 0, "user", f"{generate_text(1, 50_000)} {n // 2}") for n in range(3)
    ]
    rows += [
        (n, turn, "user", "hi there")
        for n in range(-9901, 10**4, 100)
        for turn in (0, 1)
    ]
    conflicting_cols = {
        name: lit(1)
        for name in [*CONFLICTING_COLUMNS, "depth", "node", "parent", "mass", "path"]
    }
    conv_ids_df = create_df(
        spark, "conv_id bigint", [(-2,), (77,), (77,), (30,), (None,)]
    )
    trie = build_prefix_trie(
        create_df(spark, SCHEMA, rows).withColumns(conflicting_cols), conv_ids_df
    )
    conversations = group_conversation_turns(rows) | {-2: [], 77: []}
    assert collect_trie_nodes(trie) == bag(build_trie_rows(conversations))
    assert sorted(row.conv_id for row in trie.ends.collect()) == sorted(conversations)


def test_splits_branching_trie_using_only_joins(spark, configure, splits):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(3)
    turn_keys = [(n, turn) for n in range(25) for turn in range(rng.randrange(1, 6))]
    rows = [
        (*key, "user", rng.choice(["yes", "yes", "yes", "no no"])) for key in turn_keys
    ]
    trie = build_prefix_trie(create_df(spark, SCHEMA, rows), task_nodes=1)
    assert collect_trie_nodes(trie) == bag(
        build_trie_rows(group_conversation_turns(rows))
    )
    assert len(splits) > 2


def test_each_split_level_halves_long_conversation(spark, splits):
    rows = [(1, turn, "user", "go on") for turn in range(8000)]
    rows += [
        (2, turn, "user", "go on" if turn < 700 else "stop") for turn in range(900)
    ]
    trie = build_prefix_trie(create_df(spark, SCHEMA, rows), task_nodes=1500)
    assert collect_trie_nodes(trie) == bag(
        build_trie_rows(group_conversation_turns(rows))
    )
    assert len(splits) == 3 and all(
        2 * curr <= prev for prev, curr in zip(splits, splits[1:])
    )


def test_empty_input_has_no_root_node(spark):
    assert collect_trie_nodes(build_prefix_trie(create_df(spark, SCHEMA, []))) == bag(
        []
    )
