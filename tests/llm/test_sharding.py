import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import ODD_ROWS, make_documents
from tests.support.outputs import to_multiset


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_loads_are_bounded_and_overflow_skips_only_full_shards(
    spark, as_if_large, slack
):
    hot_key_rows = [(7, f"hot key {i}") for i in range(500)]
    rows = [*((doc_id, "text") for doc_id in range(1003)), *hot_key_rows, *ODD_ROWS]
    sharded = assign_shards(
        make_documents(spark, rows), 8, ties=["text"], virtual_nodes=16, slack=slack
    )
    assignments = sharded.withColumn("point", xxhash64("doc_id")).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)

    loads = Counter(row.shard for row in assignments)
    contiguous_slots = {
        (shard, slot) for shard in range(8) for slot in range(loads[shard])
    }
    assert {(row.shard, row.slot) for row in assignments} == contiguous_slots
    capacities = {209} if slack else {189, 190}
    assert max(loads.values()) in capacities
    assert slack or min(loads.values()) in capacities

    points, owners = zip(*build_hash_ring(8, 16))
    for row in assignments:
        probe_order = (owners * 2)[bisect_left(points, row.point) :]
        assert row.home_shard == probe_order[0]
        assert all(
            loads[skipped] in capacities
            for skipped in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_near_minimal_number_of_rows(spark):
    docs = spark.range(9000).toDF("doc_id")
    before, after = (
        {row.doc_id: row for row in assign_shards(docs, n_shards).collect()}
        for n_shards in (8, 9)
    )
    assert all(
        after[doc_id].home_shard in (row.home_shard, 8)
        for doc_id, row in before.items()
    )
    assert (
        1000
        <= sum(after[doc_id].shard != row.shard for doc_id, row in before.items())
        < 1500
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    parts = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
    ] == list(range(50))


@pytest.mark.parametrize(
    "rows", [[], [(1, "é" * 500_000)], ODD_ROWS], ids=["empty", "long", "odd"]
)
def test_document_shards_computes_size_and_checksum_of_full_text(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = to_multiset(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert actual == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
