"""Cluster similar texts with MinHash LSH banding, without enumerating the pairs in each bucket.

1. Deduplicate identical texts and shuffle the distinct ones by band hash. Only texts that share a
   bucket become candidates, and the full text is fetched only for those.
2. Assign each candidate to a *group* (``home``), keyed by the best-connected text in any of its
   buckets, so near duplicates share one group regardless of how many buckets they span.
3. In each large group, split out the texts close to the centroid as a *core*. These are guaranteed
   to be pairwise similar, so their links are counted without comparing them.
4. Partition groups into *blocks* of bounded size. Replicate each text to the blocks of the groups it
   shares a bucket with, and verify each pair of blocks, a *tile*, on the full n-gram sets.
   Every candidate pair is compared in exactly one tile, which returns one row per text.
5. Merge the partial clusters from all tiles using connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.components import find_connected_components
from rollbook.llm.frames import skew_join, text_key, with_texts
from rollbook.llm.minhash import Similarity
from rollbook.llm.scratch import ScratchSpace
from rollbook.llm.words import RaggedArray, Words, iter_chunks

BLOCK_TEXTS = 256
# Texts longer than this count as multiple slots toward the block size.
_WORDS_PER_PLACE = 1024
_CENTROID_SCHEMA = "home long, blocks long, centre array<long>"


def cluster_texts(
    texts: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
    *,
    min_words: int = 0,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster rows that are transitively connected by identical or similar texts.

    Args:
        texts: ``doc_id``, ``text`` and any small passthrough columns.
        min_words: Rows with fewer words are dropped.
        block_texts: Approximate number of texts per block.

    Returns:
        The input columns except ``text``, plus ``text_key``; ``n_copies``, the number of other rows
        with identical text; ``n_links``, the number with identical or similar text; ``class_size``;
        and ``class_id`` and ``class_text``, the ``doc_id`` and ``text_key`` of the cluster's first
        row. Null ids sort last.
    """
    sketches = scratch.table(_compute_sketches(texts, similarity, min_words))
    distinct_texts = scratch.table(
        sketches.groupBy("text_key").agg(
            F.min("id").alias("id"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            ceil(F.max("n_words") / _WORDS_PER_PLACE).alias("places"),
        )
    )
    collisions = scratch.table(
        _find_bucket_collisions(sketches.join(distinct_texts, "id", "left_semi"))
    )
    assignments = scratch.table(
        _assign_blocks(
            _assign_candidate_groups(collisions).join(distinct_texts, "id"), block_texts
        )
    )
    candidates = scratch.table(with_texts(assignments, texts))
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = scratch.table(
        _assign_blocks(
            _split_group_cores(candidates, similarity, num_partitions, scratch),
            block_texts,
        )
    )
    tiles = _balance_tiles(
        _tiles(collisions, members, candidates), num_partitions
    ).groupBy("draw", "tile")
    verified_edges = tiles.applyInArrow(
        lambda tile: _verify_tile(similarity, tile), "id long, links long, other long"
    )
    edges = scratch.table(verified_edges.unionByName(_build_core_edges(members)))
    roots = find_connected_components(edges.where(col("other") < col("id")), scratch)
    return sketches.drop("id", "n_words", "bands").join(
        _build_clusters(distinct_texts, members, edges, roots), "text_key"
    )


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    keyed_texts = texts.withColumn("text_key", text_key())
    schema = f"{keyed_texts.drop('text').schema.toNullable().toDDL()}, n_words long, bands array<long>"
    sketches = keyed_texts.mapInArrow(
        partial(_sketch_batches, similarity, min_words), schema
    )
    return sketches.withColumn("id", monotonically_increasing_id())


def _sketch_batches(
    similarity: Similarity, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        word_hashes = Words.of(chunk["text"]).hashes
        rows = np.flatnonzero(word_hashes.sizes >= min_words)
        filtered = (
            chunk.drop_columns("text")
            .take(rows)
            .append_column("n_words", pa.array(word_hashes.sizes[rows]))
        )
        yield filtered.append_column(
            "bands", similarity.band_keys(word_hashes.take(rows)).to_arrow()
        )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``id`` for shared buckets, with ``reach``, the total size of the text's shared buckets."""
    bucket_entries = sketches.select("id", explode("bands").alias("bucket"))
    shared_buckets = bucket_entries.groupBy("bucket").count().where(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("id"))
    return skew_join(bucket_entries, shared_buckets, "bucket").select(
        "bucket", "id", total_bucket_size.alias("reach")
    )


def _assign_candidate_groups(collisions: DataFrame) -> DataFrame:
    leaders = collisions.groupBy("bucket").agg(
        F.max(struct("reach", "id")).alias("leader")
    )
    return (
        skew_join(collisions, leaders, "bucket")
        .groupBy("id")
        .agg(F.max("leader")["id"].alias("home"))
    )


def _assign_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Add ``blocks``, the block count of each text's group, and ``block``, the text's block index."""
    num_blocks = ceil(F.sum(least("places", lit(block_texts))) / block_texts)
    block_counts = members.groupBy("home").agg(num_blocks.alias("blocks"))
    return skew_join(members, block_counts, "home").withColumn(
        "block", pmod(xxhash64("text_key"), "blocks")
    )


def _split_group_cores(
    candidates: DataFrame,
    similarity: Similarity,
    num_partitions: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Move the core of each multi-block group into a separate group with a negative id."""
    with_centroids = _with_centroids(
        candidates.where("blocks > 1"), similarity, num_partitions
    )
    core_flags = scratch.table(
        with_centroids.mapInArrow(
            partial(_check_centroid_proximity, similarity), "id long, in_core boolean"
        )
    )
    group_id = when(col("in_core"), -1 - col("home")).otherwise(col("home"))
    members = candidates.drop("text", "blocks", "block")
    return (
        members.join(core_flags, "id", "left")
        .withColumn("home", group_id)
        .drop("in_core")
    )


def _with_centroids(
    candidates: DataFrame, similarity: Similarity, num_partitions: int
) -> DataFrame:
    """Return each ``id`` and ``text`` with its group's centroid (``centre``), computed from the first block.

    The join is salted by block, spreading a group of any size across up to ``num_partitions`` tasks.
    """
    first_blocks = candidates.where("block = 0").select("home", "blocks", "text")
    centroids = first_blocks.groupBy("home").applyInArrow(
        lambda block: _compute_centroid(similarity, block), _CENTROID_SCHEMA
    )
    salted_centroids = centroids.withColumn(
        "salt", explode(sequence(lit(0), least("blocks", lit(num_partitions)) - 1))
    )
    salted_candidates = candidates.withColumn("salt", col("block") % num_partitions)
    return salted_candidates.join(
        salted_centroids.hint("merge"), ["home", "salt"]
    ).select("id", "text", "centre")


def _compute_centroid(similarity: Similarity, block: pa.Table) -> pa.Table:
    """Compute a block's centroid: the n-grams present in more than half of its texts."""
    shingles, doc_freqs = np.unique(
        similarity.shingle_sets(block["text"]).values, return_counts=True
    )
    centroid = RaggedArray(shingles, np.array([0, len(shingles)])).where(
        2 * doc_freqs > len(block)
    )
    return (
        block.drop_columns("text")
        .slice(0, 1)
        .append_column("centre", centroid.to_arrow())
    )


def _check_centroid_proximity(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        in_core = similarity.close_to(
            similarity.shingle_sets(chunk["text"]),
            RaggedArray.from_arrow(chunk["centre"]),
        )
        yield pa.record_batch({"id": chunk["id"], "in_core": in_core})


def _build_core_edges(members: DataFrame) -> DataFrame:
    core_members = members.where("home < 0")
    core_sizes = core_members.groupBy("home").agg(F.sum("copies").alias("total"))
    link_count = col("total") - col("copies")
    return skew_join(core_members, core_sizes, "home").select(
        "id", link_count.alias("links"), col("home").alias("other")
    )


def _tiles(
    collisions: DataFrame, members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per text and tile it belongs to, flagged as ``left``, ``right`` or both."""
    bucket_entries = collisions.select("bucket", "id")
    bucket_groups = (
        bucket_entries.join(members, "id")
        .select("bucket", "home", "blocks")
        .toDF("bucket", "host", "host_blocks")
    )
    target_groups = (
        bucket_entries.join(bucket_groups.distinct(), "bucket")
        .drop("bucket")
        .distinct()
    )
    to_verify = (
        target_groups.join(members, "id")
        .where("host != home OR home >= 0")
        .join(candidates.select("id", "text"), "id")
    )
    source_block = struct("home", "block")
    target_block = struct(col("host").alias("home"), col("host_block").alias("block"))
    return to_verify.withColumn(
        "host_block", explode(sequence(lit(0), col("host_blocks") - 1))
    ).select(
        struct(
            least(source_block, target_block), greatest(source_block, target_block)
        ).alias("tile"),
        (source_block <= target_block).alias("left"),
        (source_block >= target_block).alias("right"),
        "id",
        "copies",
        "text",
    )


def _balance_tiles(tiles: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition whole tiles by their hash (``draw``) so that partitions have similar row counts.

    Tile sizes vary by 100x, which hash partitioning would ignore. Tiles are also small in bytes but
    expensive to process, so the partition count is set explicitly instead of derived from data size.
    """
    return tiles.withColumn("draw", xxhash64("tile")).repartitionByRange(
        num_partitions, "draw"
    )


def _verify_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return each matched text's linked row count and the minimum id of its component within the tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    link_counts = np.zeros_like(ids)
    min_ids = ids.copy()
    if len(tile) > 1 and len(left) and len(right):
        shingle_sets = similarity.shingle_sets(tile["text"])
        adjacency = similarity.links(
            shingle_sets.take(left), shingle_sets.take(right)
        ) & (left[:, None] != right)
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        while (adjacency & (min_ids[left, None] != min_ids[right])).any():
            min_ids[left] = np.minimum(
                min_ids[left],
                np.where(adjacency, min_ids[right], ids.max()).min(axis=1),
            )
            min_ids[right] = np.minimum(
                min_ids[right],
                np.where(adjacency.T, min_ids[left], ids.max()).min(axis=1),
            )
    return pa.table({"id": ids, "links": link_counts, "other": min_ids}).filter(
        link_counts > 0
    )


def _build_clusters(
    distinct_texts: DataFrame, members: DataFrame, edges: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build the cluster output columns for each ``text_key``."""
    sort_key = struct(col("first_id").isNull().alias("unnamed"), "first_id", "text_key")
    with_roots = members.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    clusters = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    representative = coalesce("first", sort_key)
    return (
        distinct_texts.join(
            skew_join(with_roots.select("id", "root"), clusters, "root"), "id", "left"
        )
        .join(link_counts, "id", "left")
        .select(
            "text_key",
            (col("copies") - 1).alias("n_copies"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("class_size", "copies").alias("class_size"),
            representative["first_id"].alias("class_id"),
            representative["text_key"].alias("class_text"),
        )
    )
