import random

import pytest

from rollbook.llm.language_id import identify_languages, train_language_model
from rollbook.llm.queries import document_languages
from tests.llm.corpus import ODD_ROWS, make_documents, random_text
from tests.support.outputs import to_multiset

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "ne"),
    "bb": ("sch", "ung", "ei", "ta", "ör"),
    "cc": ("жи", "ва", "ло", "ть"),
}
RNG = random.Random(1)


def random_text_in_language(lang, n_words):
    return random_text(RNG, n_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (None, random_text_in_language(lang, 200), lang)
        for lang in ("aa", "aa", "aa", "bb", "cc")
    ]
    model = train_language_model(
        make_documents(
            spark,
            [*rows, (1, None, "dd"), (2, "?", "dd"), (3, "text", None)],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == ["aa", "bb", "cc"]
    return lambda rows: identify_languages(make_documents(spark, rows), model).collect()


def test_recovers_language_proportions_and_ignores_single_foreign_word(identify):
    mixtures = [
        {"bb": 60, "aa": 30, "cc": 10},
        {"cc": 100},
        {"aa": 200, "cc": 1},
        {"aa": 40_000, "bb": 60_000},
    ]
    texts = [
        " ".join(random_text_in_language(*part) for part in mixture.items()).upper()
        for mixture in mixtures
    ]
    trilingual, monolingual, with_foreign_word, long_doc = identify(
        list(enumerate(texts))
    )
    assert dict(trilingual.languages) == pytest.approx(
        {"bb": 0.6, "aa": 0.3, "cc": 0.1}, abs=0.04
    )
    assert (trilingual.lang_pred, trilingual.score) == (
        "bb",
        pytest.approx(0.6, abs=0.04),
    )
    assert (dict(monolingual.languages), dict(with_foreign_word.languages)) == (
        {"cc": 1},
        {"aa": 1},
    )
    assert dict(long_doc.languages) == pytest.approx({"aa": 0.4, "bb": 0.6}, abs=0.02)


def test_language_is_undetermined_only_for_texts_without_letters(identify):
    rows = [*ODD_ROWS, (1, "12 345 € 😀"), (2, "語")]
    predictions = identify(rows)
    assert [(row.doc_id, row.text) for row in predictions] == rows
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score, row.languages) == ("und", 0, [])
        )
        assert 0 <= row.score <= 1


def test_empty_tables(spark, identify):
    assert identify([]) == []
    untrained = train_language_model(make_documents(spark, [], LABELLED_SCHEMA))
    assert to_multiset(
        identify_languages(make_documents(spark, [(1, "text")]), untrained),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}


def test_held_out_accuracy(spark, large_sample_dir):
    predictions = document_languages(spark, large_sample_dir).where("held_out")
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    confusion_matrix = to_multiset(
        predictions.join(docs, "doc_id"), "lang", "lang_pred"
    )
    n_correct = sum(
        count
        for (lang, lang_pred), count in confusion_matrix.items()
        if lang == lang_pred
    )
    assert n_correct >= 0.98 * confusion_matrix.total() > 1000
