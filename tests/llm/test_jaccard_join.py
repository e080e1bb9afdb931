import random
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import size, spark_partition_id

from rollbook.llm import banding
from rollbook.llm.components import find_connected_components
from rollbook.llm.jaccard_join import jaccard_join
from rollbook.llm.minhash import Similarity
from rollbook.llm.scratch import ScratchSpace
from rollbook.llm.words import Words
from tests.llm.corpus import (
    ODD_ROWS,
    find_component,
    make_documents,
    replace_random_words,
    random_words,
    links_by_brute_force,
    random_text,
)
from tests.support.outputs import to_multiset


def make_pair_at_threshold(rng):
    """Return two texts that share exactly 40 of their 50 shingles (Jaccard similarity 0.8)."""
    words = [f"w{rng.getrandbits(40)}" for _ in range(54)]
    return " ".join(words), " ".join(words[:44])


def test_classes_and_links_match_brute_force_when_clusters_span_many_blocks(
    spark, as_if_large
):
    rng = random.Random(1)
    template = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    long_text = random_text(rng, 60_000)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    full_text, truncated_text = make_pair_at_threshold(rng)
    texts = [
        *(
            replace_random_words(rng, template, rng.choice([0, 1, 1, 2, 3, 5]))
            for _ in range(120)
        ),
        *chain,
        *(f"{template[:400]} {random_text(rng, 15)}" for _ in range(30)),
        *(random_text(rng, rng.randrange(1, 80)) for _ in range(40)),
        *(
            long_text,
            replace_random_words(rng, long_text, 500),
            long_text[:200_000] + random_text(rng, 30_000),
        ),
        *(
            full_text,
            truncated_text,
            " ".join(full_text.split()[11:]),
            "Two, words!",
            "two words",
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *ODD_ROWS]
    links = links_by_brute_force([text for _, text in rows])

    def expected_row(index):
        members = find_component(links, index)
        min_doc_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        return rows[index][0], min_doc_id, len(links[index]), len(members)

    joined = jaccard_join(make_documents(spark, rows), block_texts=16)
    assert to_multiset(
        joined, "doc_id", "class_id", "n_links", "class_size"
    ) == Counter(map(expected_row, range(len(rows))))
    assert texts.index(truncated_text) in links[texts.index(full_text)]


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    template = random_text(random.Random(2), 200)
    rows = [(doc_id, f"{template} serial{doc_id}") for doc_id in range(1500)]
    make_tiles, tile_row_counts = banding._tiles, []

    def spy_on_tiles(*args):
        tile_row_counts.append(make_tiles(*args).count())
        return make_tiles(*args)

    with mock.patch.object(banding, "_tiles", spy_on_tiles):
        joined = jaccard_join(make_documents(spark, rows))
    assert to_multiset(joined, "class_id", "n_links") == {(0, 1499): 1500}
    assert tile_row_counts == [0]


def test_centroid_join_spreads_large_cluster_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    text_expr = "concat('one two three four five ', id) AS text"
    cluster = spark.range(3200).selectExpr(
        "id", "id div 3200 AS home", "100L AS blocks", "id % 100 AS block", text_expr
    )
    with_centroids = banding._with_centroids(cluster, Similarity(), 16)
    rows = with_centroids.select(
        "id", size("centre").alias("shingles"), spark_partition_id().alias("task")
    ).collect()
    assert sorted((row.id, row.shingles) for row in rows) == [
        (doc_id, 1) for doc_id in range(3200)
    ]
    assert max(Counter(row.task for row in rows).values()) < 3200 / 3


def test_skewed_tiles_are_balanced_across_partitions_without_splitting(spark):
    tiles = spark.range(24_000).selectExpr(
        "if(id < 16000, id div 500, id div 2) AS tile"
    )
    assignments = (
        banding._balance_tiles(tiles, 32)
        .select("tile", spark_partition_id().alias("task"))
        .collect()
    )
    assert len(set(assignments)) == 32 + 4000
    assert max(Counter(row.task for row in assignments).values()) < 2 * 24_000 / 32


def test_banding_parameters_reach_target_recall():
    assert Similarity().banding() == (31, 6)
    assert Similarity(threshold=1.0, max_hashes=8).banding() == (1, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(threshold=0.1, max_hashes=8)

    rng = random.Random(3)
    similarity = Similarity(recall=0.9, max_hashes=64)
    bands, rows_per_band = similarity.banding()
    texts = [text for _ in range(2000) for text in make_pair_at_threshold(rng)]
    keys = similarity.band_keys(Words.of(pa.array(texts)).hashes).values.reshape(
        -1, 2, bands
    )
    collision_rate = (keys[:, 0] == keys[:, 1]).any(axis=1).mean()
    assert collision_rate == pytest.approx(
        1 - (1 - 0.8**rows_per_band) ** bands, abs=0.02
    )


def test_word_hash_is_independent_of_position():
    words = random_words(random.Random(4), 3000)
    word_hashes = Words.of(pa.array(words)).hashes.values
    assert (
        Words.of(pa.array([None, "-- ".join(words).replace("k", "K")])).hashes.values
        == word_hashes
    ).all()
    assert len(set(word_hashes)) == len(set(words))


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(5).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(501, 500)]
    with ScratchSpace(spark) as scratch:
        roots = find_connected_components(
            spark.createDataFrame(edges, "id long, other long"), scratch
        )
        assert dict(roots.collect()) == {**dict.fromkeys(range(1, 200), 0), 501: 500}
