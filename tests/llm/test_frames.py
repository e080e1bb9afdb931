from bisect import bisect_left
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col, spark_partition_id

from rollbook.llm.frames import count_below, skew_join, sample_texts
from rollbook.llm.scratch import ScratchSpace
from tests.support.outputs import to_multiset


def test_skew_join_splits_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with ScratchSpace(spark) as scratch:
        skewed_df = scratch.table(skewed_df)
        joined_df = skew_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).withColumn("task", spark_partition_id())
        result = scratch.result(joined_df)
    assert to_multiset(result, "count") == {(10_000,): 10_000, (1,): 20_000}
    assert len(to_multiset(result.where("key = 0"), "task")) > 1
    assert not Path(urlparse(scratch.location).path).exists()


def test_count_below_matches_bisect_left(spark):
    for bounds in ([], [3], [1, 1, 4, 6], [0, 2, 3, 5, 7, 8, 9]):
        results = spark.range(-1, 11).select(count_below(bounds, col("id"))).collect()
        assert [count for (count,) in results] == [
            bisect_left(bounds, value) for value in range(-1, 11)
        ]


def test_sample_texts_limits_distinct_texts(spark):
    texts = spark.range(300).select((col("id") % 100).cast("string").alias("text"))
    assert list(to_multiset(sample_texts(texts, 7)).values()) == [3] * 7
