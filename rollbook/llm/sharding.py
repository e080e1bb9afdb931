"""Shard rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a key maps to the next node clockwise. Once a
shard is full, further keys overflow clockwise to the first shard with spare capacity. All keys
between two adjacent nodes (an *arc*) follow the same probe sequence, so assignments are planned from
per-arc counts and each row is then placed by its rank within its arc.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from rollbook.functions.arrays import identifier
from rollbook.llm.frames import count_below
from rollbook.operators.ordered import with_rank

# Limits the size of the arc counts collected to the driver and of the broadcast plan.
_MAX_VIRTUAL_NODES = 1 << 18


def assign_shards(
    df: DataFrame,
    num_shards: int = 8,
    *,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard``, contiguous zero-based ``slot`` within the shard, and ``home_shard``.

    The home shard is the ring assignment before capacity limits. When a shard is added, home shards
    change only to the new shard, and the only other rows that move are those that overflow.

    Null keys are treated like any other, and the text is not inspected. Rows with equal keys, including
    duplicate rows, each get their own slot and overflow normally. Existing columns with the same names
    as the added ones are replaced, and empty input produces empty output.

    Args:
        ties: Tie-breaker columns that order rows with the same key and let a hot key be split across tasks.
        slack: Fraction by which a shard may exceed the mean row count. With 0, shard counts differ
            by at most one; more slack moves fewer rows.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > _MAX_VIRTUAL_NODES
        or slack < 0
    ):
        raise ValueError(
            f"need 1 to {_MAX_VIRTUAL_NODES} virtual nodes in all, and a slack of 0 or more"
        )
    node_hashes, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    passthrough_cols = [
        identifier(name) for name in df.drop("shard", "slot", "home_shard").columns
    ]
    hashed = df.select(
        struct(*passthrough_cols).alias("row"),
        xxhash64(key).alias("point"),
        xxhash64(key, *ties).alias("tie"),
    ).withColumn("arc", count_below(node_hashes, col("point")) % len(node_hashes))
    ranked = with_rank(hashed, ["arc"], ["point", "tie"], "rank")

    assignments = _walk_ring(
        dict(ranked.groupBy("arc").count().collect()), node_shards, num_shards, slack
    )
    plan = df.sparkSession.createDataFrame(
        list(assignments),
        "arc int, home_shard int, passed long, taken long, shard int, first_slot long",
    )
    offset = col("rank") - 1 - col("passed")
    return (
        ranked.join(broadcast(plan), "arc")
        .where((offset >= 0) & (offset < col("taken")))
        .select(
            "row.*", "shard", (col("first_slot") + offset).alias("slot"), "home_shard"
        )
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the virtual nodes in clockwise order as (signed 64-bit hash, shard) pairs."""

    def hash_node(shard: int, replica: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}:{replica}".encode()).digest()[:8], signed=True
        )

    return sorted(
        (hash_node(shard, replica), shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def _compute_capacities(
    home_counts: Counter[int], num_shards: int, slack: float
) -> dict[int, int]:
    if slack:
        return dict.fromkeys(
            range(num_shards), math.ceil((1 + slack) * home_counts.total() / num_shards)
        )
    base_capacity, remainder = divmod(home_counts.total(), num_shards)
    shards_by_load = sorted(range(num_shards), key=lambda shard: -home_counts[shard])
    return {
        shard: base_capacity + (rank < remainder)
        for rank, shard in enumerate(shards_by_load)
    }


def _walk_ring(
    arc_counts: Mapping[int, int],
    node_shards: Sequence[int],
    num_shards: int,
    slack: float,
) -> Iterator[tuple[int, ...]]:
    """Yield assignments, advancing pending keys one node per round so each shard accepts its own keys first."""
    home_counts, loads = Counter(), Counter()
    for arc, count in arc_counts.items():
        home_counts[node_shards[arc]] += count
    capacities = _compute_capacities(home_counts, num_shards, slack)
    pending, hops = dict(sorted(arc_counts.items())), 0
    while pending:
        for arc, count in list(pending.items()):
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_assigned := min(count, capacities[shard] - loads[shard]):
                yield arc, node_shards[arc], arc_counts[
                    arc
                ] - count, num_assigned, shard, loads[shard]
                loads[shard] += num_assigned
                pending[arc] -= num_assigned
        pending, hops = {
            arc: count for arc, count in pending.items() if count
        }, hops + 1
