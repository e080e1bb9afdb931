"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.frames import text_or_empty
from rollbook.llm.jaccard_join import jaccard_join
from rollbook.llm.language_id import identify_languages, train_language_model
from rollbook.llm.licenses import scan_licenses, train_license_model
from rollbook.llm.mixing import assign_cyclic_weights, plan_mix
from rollbook.llm.sharding import assign_shards
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.llm.token_files import read_token_files, write_token_files
from rollbook.llm.toxicity import score_toxicity, train_toxicity
from rollbook.sources.tables import read_table
from rollbook.storage import new_scratch_path

_NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, whose labels are never trained on. Null ids are held out."""
    return (zeroifnull(crc32(col("doc_id").cast("string"))) % _NUM_FOLDS == 0).alias(
        "held_out"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with ``benchmark``, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one.

    ``law`` names this balancing rule. Because the assignment also depends on the other rows,
    ``grown_shard`` (the shard out of nine determined by the id alone) is null.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(doc_stats, 8, ties=["size", "text_crc32"])
    balancing_rule = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *doc_stats.columns, balancing_rule, "shard", "slot", grown_shard, "home_shard"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "languages")


def token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, token count and checksum."""
    return write_and_digest(read_table(spark, data_dir, "documents"), output_dir)


def write_and_digest(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Compute :func:`token_digests` for any documents. ``output_dir`` defaults to a new path in shared storage."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession)
    write_token_files(docs, output_dir)
    tokenized_docs = read_token_files(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that appears in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeats = (col("removed_words") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_words", "removed_paragraphs", "spans", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("text_key")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that contain a licence notice."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))
