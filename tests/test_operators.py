"""Tests for joins, ordered scans and connected components, which must stay parallel under data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    nullifzero,
    spark_partition_id,
    when,
)

from rollbook.operators.components import connected_components
from rollbook.operators.lookup import fits_broadcast, lookup, prune_by_ids
from rollbook.operators.ordered import (
    OrderedRows,
    aggregate_as_of,
    max_aggregate,
    min_aggregate,
    total,
    with_previous,
    with_rank,
)
from tests.support.outputs import to_multiset


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about 90% of rows have key 0."""
    return spark.range(2000).withColumn(
        "key", when(col("id") % 10 == 0, col("id") % 70).otherwise(0)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, either_size, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (10, None), (99, "c"), (None, "d")],
        "key bigint, label string",
    )
    assert to_multiset(
        lookup(skewed, lookup_df, ["key"], spread_by=["id"], how=how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_lookup_spreads_hot_key_when_it_cannot_broadcast(spark, skewed, as_if_large):
    lookup_df = spark.range(70).withColumnRenamed("id", "key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.9
    assert (
        largest_partition_share(lookup(skewed, lookup_df, ["key"], spread_by=["id"]))
        < 0.45
    )


def test_lookup_spreads_null_join_keys_across_partitions(spark, skewed, as_if_large):
    null_key_df = skewed.withColumn("key", nullifzero("key"))
    lookup_df = spark.range(70).withColumnRenamed("id", "key")
    assert (
        largest_partition_share(
            lookup(null_key_df, lookup_df, ["key"], spread_by=["id"], how="left")
        )
        < 0.45
    )


@pytest.mark.parametrize("wanted", [0, 3, 1500])
def test_pruning_keeps_exactly_the_requested_ids(spark, skewed, wanted):
    assert to_multiset(
        prune_by_ids(skewed, spark.range(wanted), "id"), "id"
    ) == Counter((i,) for i in range(wanted))


def test_broadcast_size_is_measured_uncompressed(spark, configure):
    configure({"spark.rollbook.broadcast_bytes": "100000"})
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(
        spark.range(100).withColumn("names", array_repeat(lit("column"), 500))
    )


def test_ordered_rows_splits_hot_key_across_partitions(skewed, as_if_large):
    assert (
        largest_partition_share(OrderedRows.by(skewed, ["key"], ["id"]).sliced) < 0.45
    )


def test_rank_and_lag_are_correct_across_slice_boundaries(spark, either_size):
    rows = [
        (key, pos)
        for key, size in ((None, 40), ("", 1), ("hot", 150), ("z", 2))
        for pos in range(size)
    ]
    df = spark.createDataFrame(rows, "key string, place int")
    assert to_multiset(with_rank(df, ["key"], ["place"], "rank")) == Counter(
        (key, pos, pos + 1) for key, pos in rows
    )
    lagged_df = with_previous(df, ["key"], ["place"]).select(
        "key", "place", "previous.place"
    )
    assert to_multiset(lagged_df) == Counter(
        (key, pos, pos - 1 if pos else None) for key, pos in rows
    )


@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize("inclusive", [True, False])
def test_aggregate_as_of_matches_brute_force(spark, as_if_large, forward, inclusive):
    rng = random.Random(3)
    probes = [(rng.choice("aaaabc"), rng.randrange(8), i) for i in range(60)]
    events = [(rng.choice("aaaabd"), rng.randrange(8), i) for i in range(90)]
    result = aggregate_as_of(
        spark.createDataFrame(probes, "key string, asked int, probe int"),
        spark.createDataFrame(events, "key string, happened int, event int"),
        ["key"],
        "asked",
        "happened",
        forward=forward,
        inclusive=inclusive,
        seen=total(lit(1)),
        low=min_aggregate("event"),
        high=max_aggregate("event"),
    )

    def compute_expected(key, probe_time):
        matches = [
            event
            for event_key, event_time, event in events
            if event_key == key
            and (
                inclusive
                if event_time == probe_time
                else (event_time > probe_time) == forward
            )
        ]
        return len(matches), min(matches, default=None), max(matches, default=None)

    assert to_multiset(result) == Counter(
        (key, probe_time, probe, *compute_expected(key, probe_time))
        for key, probe_time, probe in probes
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, configure):
    rng = random.Random(5)
    chain = rng.sample(range(40), 40)
    base_edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        *(tuple(rng.sample(range(100, 160), 2)) for _ in range(40)),
    ]
    # Graph 1 exceeds the per-task row limit by one edge; graph 2 is exactly at the limit.
    edges = [(1, *edge) for edge in [*base_edges, (200, 201)]] + [
        (2, *edge) for edge in base_edges
    ]
    configure(
        {"spark.rollbook.task_rows": str(len({frozenset(edge) for edge in base_edges}))}
    )

    roots = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for _ in edges:
        for graph, src, dst in edges:
            roots[graph, src] = roots[graph, dst] = min(
                roots[graph, src], roots[graph, dst]
            )

    result = connected_components(
        spark.createDataFrame(edges, "graph bigint, node bigint, other bigint")
    )
    assert to_multiset(result, "graph", "node", "root") == Counter(
        (*key, root) for key, root in roots.items() if key[1] != root
    )
