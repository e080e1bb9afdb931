import hashlib
import random
import re
from collections import Counter

import pytest

from rollbook.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from rollbook.storage import materialize
from tests.llm.corpus import ODD_ROWS, make_documents, random_text
from tests.support.outputs import to_multiset


def digest(level, parts):
    return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()


def root_by_hand(text):
    sections, paragraphs = [], []
    for paragraph in filter(None, re.split(r"(?<=\n)(?!\r?\n)", text or "")):
        sentences = filter(None, re.split(r"(?<=[.!?] )", paragraph))
        paragraphs.append(
            digest(
                "paragraph", (digest("sentence", sentence) for sentence in sentences)
            )
        )
        if paragraph.endswith(("\n\n", "\n\r\n")) or paragraphs[-1][0] in "01":
            sections, paragraphs = [*sections, paragraphs], []
    return digest(
        "document",
        (digest("section", section) for section in [*sections, paragraphs] if section),
    )


def test_root_hashes_match_reference_implementation_and_are_unique_per_text(
    spark, capsys
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "😀", ". ", " ", "\n", "\r\n", "? "], k=i % 9))
        for i in range(300)
    ]
    texts.append(
        "\n".join(
            f"{random_text(rng, 3)}. {random_text(rng, 3)}" for _ in range(20_000)
        )
    )
    rows = [*enumerate(texts), *ODD_ROWS]
    roots = fingerprint_documents(make_documents(spark, rows)).select(
        "doc_id", "fingerprint", "tree.n_chars"
    )
    assert to_multiset(roots) == Counter(
        (doc_id, root_by_hand(text), len(text or "")) for doc_id, text in rows
    )
    assert len(set(map(root_by_hand, texts))) == len(set(texts))
    roots.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_similarity_is_length_weighted_fraction_of_shared_leaves(spark):
    cases = {
        ("One. Two.", "One. Two."): 1,
        (None, ""): 1,
        ("One. Two.", "One. Seven."): 0.5,
        ("One.", ""): 0,
        ("a", "b"): 0,
    }
    pairs = spark.createDataFrame(list(cases), "one string, other string")
    actual = [
        score
        for (score,) in pairs.select(
            tree_similarity(build_merkle_tree("one"), build_merkle_tree("other"))
        ).collect()
    ]
    assert actual == pytest.approx(list(cases.values()))


def test_tree_diff_locates_edited_sentences(spark):
    rng = random.Random(2)
    head, tail = (
        "".join(f"{random_text(rng, 6)}. {random_text(rng, 6)}.\n" for _ in range(60))
        for _ in range(2)
    )
    before = {
        1: f"{head}Kept 😀. Old words. Kept too.\n\n{tail}",
        2: head,
        3: "Withdrawn.",
        None: "No id.",
    }
    after = {
        1: f"New title\n{head}Kept 😀. New words! Kept too.\n\n{tail}",
        2: head,
        4: None,
    }
    trees = (
        materialize(
            fingerprint_documents(make_documents(spark, [*snapshot.items()] * 2))
        )
        for snapshot in (before, after)
    )

    texts = {"removed": before, "added": after}
    edits = [
        (
            edit.doc_id,
            edit.change,
            edit.sentence,
            texts[edit.change][edit.doc_id][edit.start :][: edit.n_chars],
        )
        for edit in locate_edits(*trees).collect()
    ]
    assert Counter(edits) == Counter(
        [
            (1, "added", 0, "New title\n"),
            (1, "removed", 1, "Old words. "),
            (1, "added", 1, "New words! "),
            (3, "removed", 0, "Withdrawn."),
            (None, "removed", 0, "No id."),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
