"""Find and drop near duplicates with a self-join on the Jaccard similarity of word n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rollbook.llm.banding import BLOCK_TEXTS, cluster_texts
from rollbook.llm.frames import text_key
from rollbook.llm.minhash import Similarity
from rollbook.llm.scratch import ScratchSpace

DOCUMENT_SIMILARITY = Similarity()


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = DOCUMENT_SIMILARITY,
    *,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Link the documents whose texts are equal or similar, by :mod:`~rollbook.llm.banding`.

    No link is false, as each is verified on the full n-gram sets. A true one is missed with a chance
    of at most ``1 - similarity.recall``.

    A null text counts as empty, and a text without words is linked to equal texts only. A repeated
    row is a copy like any other. Rows with a null id take part, and a class that has no others has a
    null ``class_id``. Texts are compared whole, other columns are ignored, and no rows give no rows.

    Returns:
        One row per row of ``docs``: ``doc_id``; ``class_id``, the least id that a chain of links
        leads to; ``n_links``, the other rows it is linked to; ``n_copies``, those of them with the
        same text; ``class_size``; ``is_duplicate``, false for the class's first id and text; ``text_key``.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clusters = cluster_texts(
            docs.select("doc_id", "text"), similarity, scratch, block_texts=block_texts
        )
        is_representative = col("doc_id").eqNullSafe(col("class_id")) & (
            col("text_key") == col("class_text")
        )
        return scratch.result(
            clusters.select(
                "doc_id",
                "class_id",
                "n_links",
                "n_copies",
                "class_size",
                (~is_representative).alias("is_duplicate"),
                "text_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`jaccard_join` cluster, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    clusters = jaccard_join(docs, similarity)
    representative_keys = clusters.where("NOT is_duplicate").select(
        struct("doc_id", "text_key").alias("key")
    )
    keyed_docs = docs.select(
        struct("doc_id", text_key().alias("text_key")).alias("key"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )
