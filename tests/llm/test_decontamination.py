import random
import re
from collections import Counter
from importlib.resources import files

import duckdb

from rollbook.llm.decontamination import find_contamination, winnow
from rollbook.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    ODD_ROWS,
    make_documents,
    random_words,
    random_text,
    split_words,
)
from tests.support.outputs import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def contamination_by_brute_force(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    sorted_item_ids = tuple(sorted(map(str, item_ids - {None})))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted_item_ids,
        tuple(sorted(hit_positions)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_contamination_matches_brute_force_for_all_item_lengths(spark, either_size):
    rng = random.Random(1)
    question = random_text(rng, 40)
    thirteen_words, twelve_words = (
        " ".join(question.split()[5 : 5 + count]) for count in (13, 12)
    )
    items = [
        *((length, random_text(rng, length)) for length in range(1, 16)),
        *((100, question), (20, question), (20, question)),
        *((None, "nameless item"), (21, None), (22, "..."), (23, "Él É")),
        (24, "again " * 14),
    ]
    texts = [
        *(
            f"{random_text(rng, rng.randrange(9))} {text} {random_text(rng, rng.randrange(9))}"
            for _, text in items
        ),
        *(
            question.title().replace(" ", ",\n"),
            twelve_words,
            "él é",
            "again " * 12,
            "again " * 30,
        ),
        *(f"{thirteen_words} {'filler ' * count}" for count in (247, 248)),
        f"{random_text(rng, 20_000)} {thirteen_words} gap {question}",
    ]
    rows = [*enumerate(texts), *ODD_ROWS, (None, question)]

    results = find_contamination(
        make_documents(spark, rows), make_documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(position for span in row.spans for position in range(*span)),
            row.contaminated,
        )
        for row in results
    ]
    assert Counter(actual) == Counter(
        contamination_by_brute_force(*row, items) for row in rows
    )


def test_winnowing_selects_quarter_of_positions_and_covers_every_window(spark, capsys):
    texts = spark.createDataFrame(
        [(random_words(random.Random(2), 5000),)], "words array<string>"
    )
    fingerprints = winnow(texts, [13])
    positions = sorted(row.position for row in fingerprints.collect())
    assert 0.22 < len(positions) / 5000 < 0.28
    assert all(
        0 < current - previous <= 7
        for previous, current in zip([-1, *positions], [*positions, 5000 - 6])
    )
    fingerprints.explain()
    assert not re.search("Python|Arrow|Exchange|lambda", capsys.readouterr().out)


def test_long_window_requires_full_match(spark):
    words = random_words(random.Random(3), 60)
    docs = make_documents(
        spark,
        [(count, " ".join(["lead", *words[3 : 3 + count]])) for count in (49, 50)],
    )
    result = find_contamination(
        docs,
        make_documents(spark, [(1, " ".join(words))], ITEMS_SCHEMA),
        window_words=50,
    )
    assert dict(result.select("doc_id", "n_hit").collect()) == {49: 0, 50: 50}


def test_empty_tables(spark):
    assert to_multiset(
        find_contamination(
            make_documents(spark, [(1, "a b")]), make_documents(spark, [], ITEMS_SCHEMA)
        ),
        "n_hit",
    ) == {(0,): 1}
    assert (
        find_contamination(
            make_documents(spark, []), make_documents(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        reference = connection.sql(
            (files("rollbook.llm") / "sql" / "benchmark_contamination.sql").read_text(
                "utf-8"
            )
        )
        expected_columns = reference.columns
        expected_rows = reference.fetchall()
    result = benchmark_contamination(spark, sample_dir)
    assert (result.columns, to_multiset(result)) == (
        expected_columns,
        Counter(expected_rows),
    )
    assert any(row[-1] for row in expected_rows)
