import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from rollbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    ODD_ROWS,
    find_component,
    make_documents,
    replace_random_words,
    links_by_brute_force,
    random_text,
    split_words,
)

RNG = random.Random(1)
PARAGRAPH = random_text(RNG, 90)
PASSAGE = random_text(RNG, 50)
TOO_SHORT = random_text(RNG, 49)
REWORDED = PARAGRAPH.replace(" ".join(PARAGRAPH.split()[44:46]), "two others")
TEXTS = [
    f"opening\n{PARAGRAPH}\n{PASSAGE} and on",
    f"Ünïcode 😀\n{REWORDED}.\nclosing",
    f"before, {PASSAGE}; after",
    "lead " + PASSAGE.replace(" ", "\n", 20) + " tail",
    f"one {TOO_SHORT}",
    f"two {TOO_SHORT}",
    "\n".join([random_text(RNG, 60)] * 2),
    f"{random_text(RNG, 80_000)} {PASSAGE}",
    PARAGRAPH,
]
POOL = [random_text(RNG, RNG.choice([8, 30, 55, 120])) for _ in range(25)]
TEXTS += [
    RNG.choice(" \n\n").join(
        replace_random_words(RNG, text, RNG.choice([0, 0, 1]))
        for text in RNG.sample(POOL, 3)
    )
    for _ in range(50)
]
ROWS = [
    *enumerate(TEXTS),
    *ODD_ROWS,
    (None, PARAGRAPH),
    (8, "shares its id with a repeat"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(make_documents(spark, ROWS)).collect()


def remaining_words_by_brute_force():
    rows_with_id = [(doc_id, text or "") for doc_id, text in ROWS if doc_id is not None]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in rows_with_id:
        words = split_words(text)
        for start in range(len(words) - 49):
            doc_ids_by_ngram[" ".join(words[start : start + 50])].add(doc_id)
    paragraphs = [
        (doc_id, line)
        for doc_id, text in rows_with_id
        for line in text.split("\n")
        if split_words(line)
    ]
    links = links_by_brute_force([line for _, line in paragraphs])
    min_doc_id_by_line = {
        line: min(paragraphs[member][0] for member in find_component(links, index))
        for index, (_, line) in enumerate(paragraphs)
    }
    for doc_id, text in rows_with_id:
        words = split_words(text)
        duplicate_mask = [
            min_doc_id_by_line[line] < doc_id
            for line in text.split("\n")
            for _ in split_words(line)
        ]
        runs = [list(run) for _, run in groupby(duplicate_mask)]
        removed_mask = [
            is_duplicate and len(run) >= 50 for run in runs for is_duplicate in run
        ]
        for start in range(len(words) - 49):
            if min(doc_ids_by_ngram[" ".join(words[start : start + 50])]) < doc_id:
                removed_mask[start : start + 50] = [True] * 50
        yield doc_id, tuple(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ), sum(removed_mask)


def test_remaining_words_match_brute_force(cleaned):
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.removed_words)
        for row in cleaned
        if row.doc_id is not None
    ]
    assert Counter(actual) == Counter(remaining_words_by_brute_force())


def test_removes_near_and_exact_duplicates_but_keeps_first_document(cleaned):
    results = {row.doc_id: (row.text, row.removed_paragraphs) for row in cleaned}
    assert results[1] == ("Ünïcode 😀\nclosing", 1)
    assert results[3] == ("lead  tail", 0)
    assert results[7] == (TEXTS[7].removesuffix(PASSAGE), 0)
    assert [results[doc_id][0] for doc_id in (0, 4, 6)] == [
        TEXTS[doc_id] for doc_id in (0, 4, 6)
    ]


def test_removes_consecutive_near_duplicate_lines_when_combined_length_meets_threshold(
    spark,
):
    rng = random.Random(2)
    lines = [random_text(rng, n_words) for n_words in (24, 3, 23, 2)]
    # Changing the last word of the longer lines keeps them near-duplicates but prevents any exact 50-word match.
    first, third = (line.rpartition(" ")[0] + " changed" for line in lines[::2])
    texts = [
        "\n".join(lines),
        f"opening\n{first}\n{lines[1]}\n{third}\nclosing",
        f"{third}\n\n{lines[1]}\n---\n{first}",
        f"{first}\n{lines[3]}\n{third}",
        f"{first}\n{lines[1]}\nwords of its own\n{third}",
    ]
    results = sorted(
        remove_repeated_passages(
            make_documents(spark, list(enumerate(texts)))
        ).collect()
    )
    assert [row.text for row in results] == [
        texts[0],
        "opening\nclosing",
        "\n---\n",
        *texts[3:],
    ]
    assert [(row.removed_paragraphs, row.removed_words) for row in results] == [
        (0, 0),
        (3, 50),
        (3, 50),
        (0, 0),
        (0, 0),
    ]


def test_spans_are_code_point_offsets_of_removed_text(cleaned):
    for row in cleaned:
        if row.spans:
            text = TEXTS[row.doc_id]
            for start, end in reversed(row.spans):
                text = text[:start] + text[end:]
            assert text == row.text


def test_edge_case_rows_pass_through_unchanged(cleaned):
    assert Counter(ROWS[len(TEXTS) :]) <= Counter(
        (row.doc_id, row.text) for row in cleaned if not row.spans
    )
    assert len(cleaned) == len(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
