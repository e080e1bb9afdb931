"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. See each
operator's docstring for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.mixing import assign_cyclic_weights, mix_sources
from rollbook.llm.queries import held_out, write_and_digest
from rollbook.llm.toxicity import drop_toxic, train_toxicity
from rollbook.sources.tables import read_table
from rollbook.storage import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier. Null text is treated as empty."""
    return drop_toxic(
        docs,
        train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out())),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including the null source, to weights 1, 2, 3, 1, ... Upsampled rows keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files, then read them back and return each row's location, length and checksum."""
    return write_and_digest(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each stage writes to a subdirectory of ``out_dir`` named after it. ``out_dir`` defaults to a new shared
    scratch path. Intermediate stages write Parquet for the next stage to read; the last writes token files.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    *document_stages, (last_name, last_stage) = STAGES
    for name, stage in document_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return last_stage(spark, docs, sf_dir, f"{out_dir}/{last_name}")
