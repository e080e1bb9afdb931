"""Score texts for toxicity using weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicons and regex patterns act as labelling functions (*voters*) on every document. The handwritten
   lexicons cover only English, so more are mined from any available labels.
2. A :class:`~rollbook.llm.label_model.LabelModel` is fitted to the votes on the whole corpus.
3. A linear classifier over *terms* (words and their stems) is trained on the label model's
   posteriors. It also learns terms that only co-occur with lexicon terms.

A *family* is a cluster of exact and near-duplicate texts, and counts as one example regardless of size.
Otherwise, rare but harmless words in a heavily duplicated toxic text would be learned as abusive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from rollbook.llm.banding import cluster_texts
from rollbook.llm.frames import broadcast_if_small, text_or_empty, with_texts
from rollbook.llm.jaccard_join import DOCUMENT_SIMILARITY
from rollbook.llm.label_model import LabelModel, to_bitmask
from rollbook.llm.logistic import LinearModel, softmax
from rollbook.llm.scratch import ScratchSpace
from rollbook.llm.toxicity_voters import LEXICONS, PATTERNS, Voters, extract_terms
from rollbook.llm.words import RaggedArray, iter_chunks, map_chunks

# Counts per vote combination are collected to the driver, which is at most 2 ** _MAX_VOTERS rows.
_MAX_VOTERS = 20
_NUM_MINED_LEXICONS = 8
# Threshold on the Wilson lower bound of a mined term's precision. Three toxic texts out of three just pass.
_MIN_PRECISION = 0.42
_L1_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the classifier. Only the classifier is used for scoring."""

    voters: Voters
    label_model: LabelModel
    classifier: LinearModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    fit_rows: int = 30_000,
) -> ToxicityModel:
    """Train a toxicity model on the texts in ``docs``, using any available ``labels``.

    Labels with a null id, a null value or no matching document are ignored. A document or text with
    conflicting labels counts as toxic. With no labels, only the supplied voters are used; with no documents,
    the model scores everything near 0. Null texts are treated as empty, and other columns are ignored.

    A family with both toxic and clean texts contributes one example per class, since the difference
    between its texts may be the abusive part.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1).
        fit_rows: Maximum number of families sampled for mining lexicons and for fitting the classifier.
    """
    voters = Voters.of(lexicons, patterns)
    if len(voters.names) + _NUM_MINED_LEXICONS > _MAX_VOTERS:
        raise ValueError(
            f"at most {_MAX_VOTERS - _NUM_MINED_LEXICONS} lexicons and patterns; merge the similar ones"
        )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        targets = labels.select(
            "doc_id", (col("toxic") > 0).cast("double").alias("target")
        ).dropna()
        members = _assign_duplicate_families(texts, scratch)
        labelled = scratch.table(
            members.join(targets.groupBy("doc_id").agg(_max_target()), "doc_id")
        )

        mined_lexicons = _mine_lexicons(
            *_collect_examples(
                _sample_families(labelled, texts, fit_rows, scratch),
                None,
                voters,
                scratch,
            )
        )
        voters = replace(voters, lexicons={**voters.lexicons, **mined_lexicons})

        label_model = _fit_label_model(texts, labelled, voters, scratch)

        sample = _sample_families(
            members.withColumn("target", lit(None).cast("double")),
            texts,
            fit_rows,
            scratch,
        )
        terms, posteriors, vocabulary = _collect_examples(
            sample, label_model, voters, scratch
        )
    if len(posteriors):
        soft_labels = np.column_stack([1 - posteriors, posteriors])
        classifier = LinearModel.fit(
            terms, soft_labels, vocabulary, l1=_L1_PENALTY, sparse=True
        )
    else:
        classifier = LinearModel(
            vocabulary[:0], np.zeros((0, 2)), np.array([10.0, 0.0])
        )
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the set of terms in the full text, so abuse is not diluted in long texts.
    Null and empty texts score the same as a text with no known terms. Each input row produces one output
    row regardless of its id, and existing ``score`` or ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _score(model.classifier))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.where(_score(model.classifier) < 0.5)


def _score(classifier: LinearModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(
                softmax(classifier.logits(extract_terms(chunk)))[:, 1]
            ),
            texts,
        )

    return toxicity(make_valid_utf8(text_or_empty()))


def _wilson_lower_bound(
    successes: np.ndarray | Column, trials: np.ndarray | Column
) -> np.ndarray | Column:
    """Return the lower bound of the 95% Wilson score interval."""
    z = 1.96
    return (
        successes
        + z * z / 2
        - z * (successes * (trials - successes) / trials + z * z / 4) ** 0.5
    ) / (trials + z * z)


def _max_target() -> Column:
    return F.max("target").alias("target")


def _assign_duplicate_families(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``family`` hash and ``varied`` (whether the family's texts differ)."""
    family = xxhash64("class_text")
    has_variants = col("class_size") > col("n_copies") + 1
    with ScratchSpace(texts.sparkSession) as clustering_scratch:
        clusters = cluster_texts(texts, DOCUMENT_SIMILARITY, clustering_scratch)
        return scratch.table(
            clusters.select(
                "doc_id",
                "text_key",
                family.alias("family"),
                has_variants.alias("varied"),
            )
        )


def _sample_families(
    members: DataFrame, texts: DataFrame, max_families: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct texts of up to ``max_families`` families, taking the lowest hashes for determinism."""
    (max_hash,) = (
        members.select("family")
        .distinct()
        .orderBy("family")
        .limit(max_families)
        .agg(F.max("family"))
        .first()
    )
    sampled = (
        members.where(col("family") <= lit(max_hash))
        .groupBy("text_key", "family", "varied")
        .agg(_max_target())
    )
    return with_texts(scratch.table(sampled), texts)


def _collect_examples(
    sample: DataFrame,
    label_model: LabelModel | None,
    voters: Voters,
    scratch: ScratchSpace,
) -> tuple[RaggedArray, np.ndarray, pd.Index]:
    """Collect the sampled families to the driver as ``(terms, targets, vocabulary)``.

    Only lexicon terms and terms that predict the target are kept. Targets are the posteriors of
    ``label_model``, or the sample's ``target`` column if no model is given.
    """
    schema = "family long, varied boolean, target double, terms array<long>"
    text_terms = scratch.table(
        sample.mapInArrow(partial(_emit_terms, label_model, voters), schema)
    )
    family_terms = scratch.table(_merge_family_terms(text_terms.where("varied")))
    examples = text_terms.where("NOT varied").drop("varied").unionByName(family_terms)
    predictive_terms = (
        examples.select("target", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.round(_wilson_lower_bound(F.sum("target"), count("*")), 9).alias(
                "precision"
            )
        )
        .where(col("precision") > _MIN_PRECISION / 2)
    )
    vocabulary = pd.Index(
        np.union1d(
            scratch.table(predictive_terms)
            .toArrow()["term"]
            .to_numpy()
            .view(np.uint64),
            voters.terms,
        )
    )
    filtered = examples.mapInArrow(partial(_filter_terms, vocabulary), examples.schema)
    collected = filtered.toArrow().sort_by(
        [("family", "ascending"), ("target", "ascending")]
    )
    return (
        RaggedArray.from_arrow(collected["terms"]),
        collected["target"].to_numpy(),
        vocabulary,
    )


def _merge_family_terms(text_terms: DataFrame) -> DataFrame:
    """Aggregate each family's terms into one row for its toxic texts and one for its clean texts."""
    is_toxic = (col("target") >= 0.5).alias("side")
    exploded = text_terms.select(
        "family", is_toxic, "target", explode_outer("terms").alias("term")
    )
    return (
        exploded.groupBy("family", "side")
        .agg(_max_target(), collect_set("term").alias("terms"))
        .drop("side")
    )


def _emit_terms(
    label_model: LabelModel | None, voters: Voters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = extract_terms(chunk["text"]).distinct()
        target = (
            label_model.posterior(voters.vote(chunk["text"], terms))
            if label_model
            else chunk["target"]
        )
        yield pa.record_batch(
            {
                "family": chunk["family"],
                "varied": chunk["varied"],
                "target": target,
                "terms": terms.to_arrow(),
            }
        )


def _filter_terms(
    vocabulary: pd.Index, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = RaggedArray.from_arrow(batch["terms"])
        known_terms = terms.where(pd.Index(terms.values).isin(vocabulary))
        yield batch.drop_columns("terms").append_column("terms", known_terms.to_arrow())


def _mine_lexicons(
    terms: RaggedArray, targets: np.ndarray, vocabulary: pd.Index
) -> dict[str, np.ndarray]:
    """Mine disjoint lexicons by repeatedly running greedy set cover on the toxic texts with the unused terms."""
    unused_term_ids = terms.numbered_by(vocabulary)
    lexicons = {}
    for i in range(_NUM_MINED_LEXICONS):
        selected = _greedy_set_cover(unused_term_ids, targets)
        lexicons[f"mined_{i}"] = vocabulary.to_numpy()[selected]
        unused_term_ids = unused_term_ids.where(
            ~np.isin(unused_term_ids.values, selected)
        )
    return lexicons


def _greedy_set_cover(example_terms: RaggedArray, targets: np.ndarray) -> np.ndarray:
    """Repeatedly select the term with the highest precision lower bound on the still-uncovered toxic texts.

    This skips rare terms that look toxic only because they co-occur with an already selected term.
    """
    clean, toxic = (
        example_terms.where(targets[example_terms.owners] == target)
        for target in (0, 1)
    )
    false_positives = np.bincount(
        clean.values, minlength=example_terms.values.max(initial=0) + 1
    )
    row_indices = toxic.owners
    term_ids = toxic.values
    selected = []
    while len(term_ids):
        true_positives = np.bincount(term_ids, minlength=len(false_positives))
        precision = _wilson_lower_bound(
            true_positives, np.maximum(true_positives + false_positives, 1)
        )
        if precision.max() < _MIN_PRECISION:
            break
        selected.append(precision.argmax())
        uncovered = ~np.isin(row_indices, row_indices[term_ids == selected[-1]])
        row_indices = row_indices[uncovered]
        term_ids = term_ids[uncovered]
    return np.array(selected, int)


def _fit_label_model(
    texts: DataFrame, labelled: DataFrame, voters: Voters, scratch: ScratchSpace
) -> LabelModel:
    """Fit the label model to the counts of each vote combination in the corpus.

    A family's label counts once per combination; otherwise its duplicates would dominate the estimate
    for all texts with the same votes.
    """
    doc_labels = broadcast_if_small(
        scratch.table(
            labelled.groupBy("doc_id").agg(
                _max_target(), F.min("family").alias("family")
            )
        )
    )
    doc_votes = texts.mapInArrow(
        partial(_apply_voters, voters), "doc_id long, votes long"
    ).join(doc_labels, "doc_id", "left")
    target = col("target")
    unlabelled_count = F.sum(when(target.isNull(), col("count")).otherwise(0))
    family_counts = doc_votes.groupBy("votes", "target", "family").count()
    vote_counts = family_counts.groupBy("votes").agg(
        unlabelled_count, count_if(target == 0), count_if(target == 1)
    )
    counts = (
        scratch.table(vote_counts.toDF("votes", "unlabelled", "clean", "toxic"))
        .toArrow()
        .sort_by("votes")
    )
    votes = (
        counts["votes"].to_numpy()[:, None] >> np.arange(len(voters.names)) & 1
    ).astype(bool)
    return LabelModel.fit(
        votes,
        counts["unlabelled"].to_numpy(),
        np.column_stack([counts["clean"], counts["toxic"]]),
    )


def _apply_voters(
    voters: Voters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        votes = voters.vote(chunk["text"], extract_terms(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "votes": to_bitmask(votes)})
