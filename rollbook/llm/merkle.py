"""Merkle tree document fingerprints, implemented with built-in DataFrame functions only.

The tree levels are document (root), section, paragraph and sentence (leaf). Each node is a
``struct<hash, n_chars, children>``, where the hash is the SHA-256 of the level name followed by the
child hashes, or by the text for a leaf. The leaves cover the text exactly, so two roots are equal
if and only if the texts are, and an edit changes only the nodes on the paths from the root to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from rollbook.functions.arrays import bind
from rollbook.llm.frames import split_at

_LEVELS = ("section", "paragraph", "sentence")
_PARAGRAPH_BOUNDARY = r"(?<=\n)(?!\r?\n)"
_SENTENCE_BOUNDARY = r"(?<=[.!?] )"
# Content-defined chunking: one paragraph in eight, chosen by hash, also ends a section. This splits
# texts that have no blank lines, and keeps an insertion from shifting later section boundaries.
_SECTION_BOUNDARY_THRESHOLD = "2"
_HASH_CHARS = 64


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for each row of ``docs``.

    The result depends only on the full text. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output. A null text is treated as empty,
    which yields a root with no children.
    """
    trees = docs.select("doc_id", build_merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree. A paragraph is a line plus any trailing blank lines, which also end its section."""
    return bind(
        split_at(text, _PARAGRAPH_BOUNDARY),
        lambda paragraphs: _build_node("document", _build_section_nodes(paragraphs)),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice coefficient of two trees' distinct leaves, or 1 if the roots are equal."""

    def dice_coefficient(leaves: Column) -> Column:
        shared = array_intersect(leaves[0], leaves[1])
        return (
            2
            * _sum_leaf_lengths(shared)
            / (_sum_leaf_lengths(leaves[0]) + _sum_leaf_lengths(leaves[1]))
        )

    return when(tree["hash"] == other["hash"], 1.0).otherwise(
        bind(
            array(_get_distinct_leaves(tree), _get_distinct_leaves(other)),
            dice_coefficient,
        )
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two stored results of :func:`fingerprint_documents`, descending only into changed subtrees.

    Trees are joined on ``doc_id``. A subtree that only moved is not an edit. An unmatched document,
    including any with a null id, is reported as entirely removed or added. Duplicate rows count once.

    Returns:
        One row per sentence found on only one side: ``doc_id``; ``change`` (``removed`` or ``added``);
        the zero-based ``section``, ``paragraph`` and ``sentence`` indices, each relative to its
        parent; and ``start`` and ``n_chars``, in code points of that side's text.
    """
    sides = [
        trees.select(
            "doc_id",
            "fingerprint",
            lit(0).cast("long").alias("start"),
            col("tree").alias("node"),
        )
        for trees in (before, after)
    ]
    sides = [
        side.dropDuplicates(["doc_id", "fingerprint"])
        for side in _drop_matching_nodes(*sides)
    ]
    for depth in range(len(_LEVELS)):
        sides = _drop_matching_nodes(
            *(_explode_children(side, depth) for side in sides)
        )
    removed, added = (
        side.select(
            "doc_id", lit(change).alias("change"), *_LEVELS, "start", "node.n_chars"
        )
        for side, change in zip(sides, ("removed", "added"))
    )
    return removed.unionByName(added)


def _hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _build_node(level: str, children: Column) -> Column:
    def build_struct(child_nodes: Column) -> Column:
        digest = _hash(level, array_join(child_nodes["hash"], ""))
        return struct(
            digest,
            _sum(child_nodes["n_chars"]).alias("n_chars"),
            child_nodes.alias("children"),
        )

    return bind(children, build_struct)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(
            _hash("sentence", sentence), length(sentence).cast("long").alias("n_chars")
        )

    return _build_node(
        "paragraph", transform(split_at(text, _SENTENCE_BOUNDARY), build_leaf)
    )


def _build_section_nodes(texts: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        has_blank_line = texts[index].endswith("\n\n") | texts[index].endswith("\n\r\n")
        is_boundary = (
            has_blank_line
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (index == size(texts) - 1)
        )
        return when(is_boundary, index + 1)

    def group_paragraphs(paragraphs: Column) -> Column:
        return bind(
            array_compact(transform(paragraphs, get_section_end)),
            lambda ends: _slice_into_sections(paragraphs, ends),
        )

    return bind(transform(texts, _build_paragraph_node), group_paragraphs)


def _slice_into_sections(paragraphs: Column, ends: Column) -> Column:
    def build_section(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        return _build_node("section", F.slice(paragraphs, start + 1, end - start))

    return transform(ends, build_section)


def _get_distinct_leaves(tree: Column) -> Column:
    """Return the distinct leaves as hash-plus-length strings, since Spark intersects strings by hashing."""
    leaves = flatten(flatten(tree["children"]["children"])["children"])
    return array_distinct(
        transform(
            leaves, lambda leaf: concat(leaf["hash"], leaf["n_chars"].cast("string"))
        )
    )


def _sum_leaf_lengths(leaves: Column) -> Column:
    return _sum(
        transform(leaves, lambda leaf: substr(leaf, lit(_HASH_CHARS + 1)).cast("long"))
    )


def _drop_matching_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Anti-join each side against the other on document id and node hash."""
    left, right = (side.withColumn("hash", col("node.hash")) for side in (left, right))
    join_keys = ["doc_id", "hash"]
    return [
        side.join(other.select(*join_keys), join_keys, "left_anti")
        for side, other in ((left, right), (right, left))
    ]


def _explode_children(nodes: DataFrame, depth: int) -> DataFrame:
    parent_keys = ["doc_id", "fingerprint", *_LEVELS[:depth]]
    level = _LEVELS[depth]
    children = nodes.select(
        *parent_keys, "start", posexplode("node.children").alias(level, "node")
    )
    preceding_siblings = (
        Window.partitionBy(*parent_keys)
        .orderBy(level)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return children.withColumn(
        "start",
        col("start") + zeroifnull(F.sum("node.n_chars").over(preceding_siblings)),
    )
