"""Tests for community detection on block-partitioned links. All graphs are synthetic."""

from itertools import combinations

from claimgraph.operators import adjacency, communities
from claimgraph.operators.network import symmetrize_pairs
from claimgraph.scratch import materialize
from tests.support.metrics import measured_work
from tests.support.tables import bag, create_df


def test_move_step_shuffles_less_than_one_byte_per_link(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs = spark.range(400 * 400).selectExpr("id div 400 AS low", "id % 400 AS high")
    links = materialize(
        symmetrize_pairs(pairs.filter("low < high AND hash(low, high) % 3 = 0"))
    )
    shuffle_bytes = []
    original_move = communities._move

    def measured_move(*args):
        with measured_work(spark) as metrics:
            result = original_move(*args)
        shuffle_bytes.append(metrics.bytes_shuffled)
        return result

    monkeypatch.setattr(communities, "_move", measured_move)
    assert communities.find_communities(links, tolerance=1).count() == 400
    assert max(shuffle_bytes) < links.count()


def test_communities_are_independent_of_block_count(spark, monkeypatch):
    pairs = [
        pair
        for start in (0, 6, 12)
        for pair in combinations(range(start, start + 6), 2)
    ]
    pairs += [(n, 18) for n in range(15)]
    sparse_id_pairs = [[(n - 9) * 10**18 for n in pair] for pair in pairs]
    links = symmetrize_pairs(
        materialize(create_df(spark, "low bigint, high bigint", sparse_id_pairs))
    )
    single_block_result = bag(communities.find_communities(links, tolerance=0.1))
    monkeypatch.setattr("claimgraph.operators.link_blocks._LARGE_BLOCK", 50)
    monkeypatch.setattr(communities, "_HUB_DEGREE", 10)
    assert (
        bag(communities.find_communities(links, tolerance=0.1)) == single_block_result
    )
    assert 1 < len({community for _, community in single_block_result}) < 19


def test_vertex_with_multiple_adjacency_lists_sends_one_message_per_link(
    spark, monkeypatch
):
    monkeypatch.setattr(adjacency, "_LIST_SIZE", 4)
    links = symmetrize_pairs(spark.range(1, 16).selectExpr("0L AS low", "id AS high"))
    degrees = links.groupBy("src").count()
    messages = adjacency.Adjacency(links, degrees.toDF("vertex", "degree")).send(
        degrees
    )
    assert bag(messages) == bag(
        row for n in range(1, 16) for row in ((0, 15, n), (n, 1, 0))
    )
