"""Test the skew-aware ranking and join operators for correctness and partition balance."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from claimgraph.operators import joins, ranking
from claimgraph.operators.graph import Graph
from claimgraph.operators.lookup import LookupBatch
from claimgraph.scratch import materialize
from tests.support.metrics import measured_work
from tests.support.tables import bag, create_df

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def compute_max_partition_share(df):
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def grouped():
    """Return (key, value, rank within key) rows, with over half of them on one hot key."""
    rng, key_counts = Random(3), Counter()
    rows = []
    for value in range(600):
        key = rng.choice(["hot"] * 5 + ["a", "", None])
        key_counts[key] += 1
        rows.append((key, value, key_counts[key]))
    return rng.sample(rows, len(rows))


@pytest.fixture
def hot(spark):
    key = expr("if(id % 3 = 0, 0, id % 1000) AS key")
    return spark.range(0, 60_000, numPartitions=12).select(
        key, xxhash64("id").alias("value")
    )


def test_rows_are_numbered_across_partitions(spark, configure, grouped):
    configure(SMALL_PARTITION_CONF)
    df = create_df(spark, "key string, value int", grouped)
    assert bag(ranking.add_row_numbers(df, ["key"], ["value"])) == bag(grouped)


def test_top_k_applies_per_group_limit(spark, configure, grouped):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    depths = {"hot": 200, "a": 3, "": 0, None: 11}
    rows_with_depth = [(key, value, depths[key]) for key, value, _ in grouped]
    df = create_df(spark, "key string, value int, depth int", rows_with_depth)
    actual = ranking.top_k_per_group_by_depth(
        df, ["key"], ["value"], [3, 11, 200]
    ).drop("depth")
    assert bag(actual) == bag(row for row in grouped if row[2] <= depths[row[0]])


def test_high_limit_lookup_does_not_increase_shuffle_for_other_lookups(spark):
    nodes = spark.range(1200).selectExpr(
        "string(id) AS ontology_id", "'<' || id || '>' AS name"
    )
    edges = spark.range(40 * 1200, numPartitions=2).selectExpr(
        "string(id % 40) AS head_ontology_id",
        "string(id div 40) AS tail_ontology_id",
        "'CAUSES' AS predicate",
        "'lab' AS source",
        "array('1') AS pubmed_ids",
    )
    graph = Graph(materialize(nodes), materialize(edges))
    schema = (
        "term string, direction string, predicate string, source string, max_rows int"
    )

    def count_shuffled_rows(*limits):
        lookups = [
            (f"<{n}>", "head", None, None, limit) for n, limit in enumerate(limits)
        ]
        batch = LookupBatch(create_df(spark, schema, lookups), graph)
        with measured_work(spark) as metrics:
            assert len(batch.matches().collect()) == sum(limits)
        return metrics.rows_shuffled

    assert count_shuffled_rows(1000, *[10] * 39) <= count_shuffled_rows(
        1000
    ) + count_shuffled_rows(*[10] * 39)


def test_rank_column_is_bigint_regardless_of_limit(spark):
    ranked_dfs = (
        ranking.top_k_per_group(spark.range(3), ["id"], ["id"], k) for k in (2, 10**6)
    )
    assert {dict(df.dtypes)["place"] for df in ranked_dfs} == {"bigint"}


def test_top_k_applies_per_member_limit(spark, grouped):
    members = [("hot", 1), ("hot", 32), ("hot", 300), ("a", 31), ("absent", 5)]
    actual = ranking.top_k_per_member(
        create_df(spark, "key string, depth int", members),
        create_df(spark, "key string, value int", grouped),
        ["key"],
        ["value"],
    )
    expected = [
        (key, depth, value)
        for member_key, depth in members
        for key, value, rank in grouped
        if key == member_key and rank <= depth
    ]
    assert bag(actual) == bag(expected)


def test_keep_first_per_key_applies_group_limit_before_single_shuffle(hot):
    plan = get_final_plan(ranking.keep_first_per_key(hot, ["key"], ["value"]))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_skew_join_splits_hot_key_unlike_plain_join(configure, hot):
    configure(SMALL_PARTITION_CONF)
    counts_df = hot.groupBy("key").count()
    assert (
        compute_max_partition_share(hot.join(counts_df, "key").filter("value != count"))
        > 1 / 3
    )
    assert (
        compute_max_partition_share(
            joins.skew_join(hot, counts_df, ["key"]).filter("value != count")
        )
        < 1 / 8
    )


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df = create_df(spark, "key int", [(1,), (2,)])
    bigint_df = create_df(spark, "key bigint", [(2,), (3,)])
    assert bag(joins.skew_join(int_df, bigint_df, ["key"])) == bag([(2,)])


def test_probe_join_never_broadcasts_exploded_rows(spark, configure, hot):
    table_df = materialize(hot)
    probe_df = spark.range(1).selectExpr("explode(sequence(1L, 3L)) AS key")
    assert "BuildRight" in get_final_plan(joins.probe_join(probe_df, table_df, ["key"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    assert "Broadcast" not in get_final_plan(
        joins.probe_join(probe_df, table_df, ["key"])
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(300).selectExpr("int(id < 280) AS key", "id AS a")
    right_df = spark.range(200).selectExpr("if(id < 190, 1, id % 3) AS key", "id AS b")
    joined_df = joins.tiled_join(
        left_df,
        right_df,
        "key",
        joins.count_rows_per_key(left_df, right_df, "key"),
        side=16,
    )
    assert bag(joined_df) == bag(left_df.join(right_df, "key"))
    assert compute_max_partition_share(joined_df) < 1 / 4


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_many_to_many_join_distributes_high_fanout_key(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = materialize(spark.range(3000, numPartitions=1).selectExpr("0 AS key", "id"))
    joined_df = joins.many_to_many_join(df, df.toDF("key", "other"), "key")
    assert (
        joined_df.count() == 3000**2 and compute_max_partition_share(joined_df) < 1 / 3
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_prefiltered_join_shuffles_only_matching_probe_rows(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    probe_df = spark.range(100_000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS probe"
    )
    rows = [(0, n) for n in range(3 * joins.TILE_SIDE)] + [
        (5, 0),
        (5, 0),
        (None, 1),
        (-1, 2),
    ]
    table_df = materialize(create_df(spark, "key bigint, value int", rows))
    with measured_work(spark) as metrics:
        actual = bag(joins.prefiltered_join(probe_df, table_df, "key"))
    matched_rows = [row for row in rows if row[0] in (0, 5)]
    assert actual == bag(
        (key, 2 * key + n, value) for key, value in matched_rows for n in (0, 1)
    )
    assert metrics.rows_shuffled < 2 * len(rows)
