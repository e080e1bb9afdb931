import os
import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import ODD_ROWS, make_documents, replace_random_words, random_text
from tests.support.outputs import to_multiset

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the tokenizers' folder",
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": make_documents(
            spark, rows, "doc_id long, text string, source string"
        ),
        "labels": make_documents(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_documents(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, out_dir):
    rng = random.Random(1)
    question = random_text(rng, 30)
    clean = [
        (i, random_text(rng, 120), ["big", "big", "big", "small", None][i % 5])
        for i in range(100)
    ]
    clean.append((100, f"{random_text(rng, 50_000)} {question}", "big"))
    # Synthetic toxic text for this test.
    toxic = [
        (200 + i, f"{random_text(rng, 50)} you idiot, you loser", "big")
        for i in range(12)
    ]
    duplicates = [
        (300, clean[0][1], "small"),
        (301, replace_random_words(rng, clean[1][1], 1), "big"),
    ]
    contaminated = [(400, f"{random_text(rng, 60)} {question}", "big")]
    edge_cases = [(*row, None) for row in ODD_ROWS]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _, _ in clean[:50] + toxic[:8]]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean, *toxic, *duplicates, *contaminated, *edge_cases],
        labels,
        [(1, question)],
    )

    digests = corpus_pipeline.run(spark, str(tmp_path), out_dir)
    stages = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    original, non_toxic, deduplicated, decontaminated, mixed = (
        to_multiset(df, "doc_id", "text", "source") for df in [docs, *stages]
    )
    assert original - non_toxic == Counter(toxic)
    assert non_toxic - deduplicated == Counter(
        [*duplicates, (9002, "", None), (None, None, None), edge_cases[6]]
    )
    assert deduplicated - decontaminated == Counter(contaminated)
    assert mixed.keys() <= decontaminated.keys()
    assert {mixed[row] for row in decontaminated if row[2] != "big"} == {3}
    assert to_multiset(digests, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _ in mixed.elements()
    )
    assert list(Path(out_dir).glob("token_files/*.s8b"))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
