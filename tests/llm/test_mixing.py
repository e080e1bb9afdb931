import math
from collections import Counter

import pytest

from rollbook.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import ODD_ROWS, make_documents
from tests.support.outputs import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_capped_and_excess_is_redistributed(spark, either_size):
    counts = {"B": 3000, "a": 20, "\uffff": 500, "😀": 400, None: 80}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents(
        spark,
        [(doc_id, "one\ttwo words\n", source) for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    weights = assign_cyclic_weights(docs)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "\uffff": 3, "😀": 1, None: 2}

    plan = (
        plan_mix(docs, weights)
        .select("row.source", "source_size", "target", "rate", "copies")
        .collect()
    )
    targets = {"B": 2200, "a": 120, "\uffff": 3000, "😀": 2200, None: 480}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(row.source_size == 2 * counts[row.source] for row in plan)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    sampled_sizes = {
        source: sum(2 * row.copies for row in plan if row.source == source)
        for source in counts
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.08)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = [(*row, "odd") for row in ODD_ROWS] + [
        (doc_id, "a b c", "plain") for doc_id in range(40)
    ]
    rows += [(50, "word " * 200_000, "unweighted"), (51, None, "wordless")]
    docs = make_documents(spark, rows, DOCUMENTS_SCHEMA)
    weight_rows = [
        ("odd", 1.0),
        ("plain", 0.5),
        ("plain", 0.5),
        ("wordless", 9.0),
        ("x", None),
    ]
    weights = spark.createDataFrame(weight_rows, WEIGHTS_SCHEMA)
    plan = plan_mix(docs, weights, budget=0.0005, seed=7).collect()
    assert [entry.size for entry in plan] == [
        len((text or "").split()) for _, text, _ in rows
    ]
    assert {entry.row.source for entry in plan if entry.copies} == {"odd", "plain"}

    mixed = mix_sources(docs.repartition(3), weights, budget=0.0005, seed=7)
    assert mixed.columns == docs.columns
    assert to_multiset(mixed) == Counter(
        tuple(entry.row) for entry in plan for _ in range(entry.copies)
    )
    assert to_multiset(
        mix_sources(docs, weights, budget=0.0005, seed=8)
    ) != to_multiset(mixed)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs)).collect() == []
