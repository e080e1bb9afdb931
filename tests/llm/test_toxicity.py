import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rollbook.llm.label_model import LabelModel
from rollbook.llm.logistic import LinearModel
from rollbook.llm.queries import toxicity_scores
from rollbook.llm.toxicity import score_toxicity, train_toxicity
from rollbook.llm.toxicity_voters import extract_terms
from tests.llm.corpus import (
    ODD_ROWS,
    make_documents,
    replace_random_words,
    random_words,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults in a language that none of the built-in lexicons cover.
FOREIGN_INSULTS = ["Żgrob", "xnurf", "qwalp", "brrzt"]
RARE_SYLLABLES = [consonant + vowel for consonant in "dfghps" for vowel in "aeiou"]


def make_toxic_text(rng, insults, n_words=40):
    return f"{random_text(rng, n_words)} {', '.join(rng.sample(insults, 2))}!"


def train_with_toxic_texts(spark, rng, long_toxic_texts):
    """Train on short texts plus the given toxic texts. Return the model and the ids of the short texts it flags."""
    rows = [
        (
            doc_id,
            (
                random_text(rng, 40)
                if doc_id % 6
                else make_toxic_text(rng, FOREIGN_INSULTS)
            ),
        )
        for doc_id in range(600)
    ]
    long_rows = list(enumerate(long_toxic_texts, 1000))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id, _ in long_rows
    ]
    model = train_toxicity(
        make_documents(spark, rows + long_rows),
        make_documents(spark, labels, LABELS_SCHEMA),
    )
    return model, {
        row.doc_id
        for row in score_toxicity(make_documents(spark, rows), model).collect()
        if row.predicted
    }


def test_label_model_recovers_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.3, 0.15], [0.7, 0.6, 0.5, 0.3, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.zeros((len(patterns), 2)))
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.99
    assert abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.2 < 0.9 < independent_posterior


def test_foreign_lexicon_learned_from_labels_applies_to_full_unlabelled_texts(
    spark, as_if_large
):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            (
                random_text(rng, 40)
                if doc_id % 6
                else make_toxic_text(rng, FOREIGN_INSULTS)
            ),
        )
        for doc_id in range(600)
    ]
    rows += [
        (600, make_toxic_text(rng, FOREIGN_INSULTS, 100_000)),
        (601, random_text(rng, 100_000)),
        (606, "żgrob XNURF"),
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (301, None), (77_777, 1), (0, 0), (0, 1)]

    docs = make_documents(spark, [*rows, *ODD_ROWS])
    scored = score_toxicity(
        docs,
        train_toxicity(
            docs,
            make_documents(spark, labels + edge_case_labels, LABELS_SCHEMA),
            fit_rows=500,
        ),
    )
    predictions = scored.collect()
    assert {row.doc_id for row in predictions if row.predicted} == {
        doc_id for doc_id, _ in rows if doc_id % 6 == 0
    }
    assert len(predictions) == len(rows) + len(ODD_ROWS)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert len({row.score for row in predictions if not row.text}) == 1


def test_labelled_near_duplicates_count_as_one_text(spark):
    rng = random.Random(4)
    # A long synthetic text that contains no abusive words.
    template = random_text(rng, 2000, syllables=RARE_SYLLABLES)
    model, flagged_ids = train_with_toxic_texts(
        spark, rng, [replace_random_words(rng, template, 2) for _ in range(300)]
    )
    assert flagged_ids == set(range(0, 600, 6))
    assert not model.classifier.vocabulary.isin(
        extract_terms(pa.array([template])).values
    ).any()


def test_vocabulary_retains_insults_despite_many_higher_ranked_terms(spark):
    rng = random.Random(5)
    # The synthetic texts use the same words in different orders, so they are not near-duplicates.
    words = random_words(rng, 2000, RARE_SYLLABLES)
    model, flagged_ids = train_with_toxic_texts(
        spark, rng, [" ".join(rng.sample(words, len(words))) for _ in range(60)]
    )
    assert flagged_ids == set(range(0, 600, 6))
    assert np.isin(
        extract_terms(pa.array(words + FOREIGN_INSULTS)).values,
        model.classifier.vocabulary,
    ).all()


def test_sparse_fit_matches_dense_fit():
    rng = random.Random(6)
    texts = [
        random_text(rng, 10) if i % 4 else make_toxic_text(rng, FOREIGN_INSULTS, 10)
        for i in range(99)
    ]
    terms = extract_terms(pa.array([*texts, ""]))
    targets = np.tile([[0.1, 0.9], *[[0.9, 0.1]] * 3], (25, 1))
    vocabulary = pd.Index(np.unique(terms.values))
    dense, sparse = (
        LinearModel.fit(terms, targets, vocabulary, l2=1.0, sparse=is_sparse)
        for is_sparse in (False, True)
    )
    assert np.diff(sparse.logits(terms)) == pytest.approx(
        np.diff(dense.logits(terms)), abs=1e-3
    )


def test_learns_terms_cooccurring_with_builtin_lexicons_without_labels(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            (
                random_text(rng, 30)
                if doc_id % 5
                else make_toxic_text(rng, ["idiot", "loser", "scum"]) + " xnurf"
            ),
        )
        for doc_id in range(400)
    ]
    model = train_toxicity(
        make_documents(spark, rows), make_documents(spark, [], LABELS_SCHEMA)
    )
    unseen = make_documents(
        spark,
        [(1, "what an idiot, scum and loser, xnurf"), (2, "xnurf"), (3, "kind words")],
    )
    toxic_score, cooccurring_score, clean_score = (
        row.score for row in score_toxicity(unseen, model).collect()
    )
    assert toxic_score > 0.9
    assert cooccurring_score > 10 * clean_score


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = train_toxicity(
        make_documents(spark, []), make_documents(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [(1, "anything")]), model)
        .first()
        .predicted
        == 0
    )


def test_held_out_precision_and_recall(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled = scores.join(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    # Some low-quality documents keep a toxic label but no longer contain the abuse, so measure recall on prose only.
    toxic_prose_predictions = [
        row.predicted for row in labelled if row.toxic and row.quality
    ]
    assert sum(toxic_prose_predictions) >= 0.95 * len(toxic_prose_predictions) > 50
    assert sum(row.toxic and row.predicted for row in labelled) >= 0.95 * sum(
        row.predicted for row in labelled
    )
