"""Mix a corpus's sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.frames import split_at
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import with_rank
from rollbook.storage import materialize

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_RANDOM_BITS = 53


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    ranked = with_rank(sources, ["corpus"], [asc_nulls_last("source")], "rank")
    weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A document's size is its word count, split on ASCII whitespace. ``budget`` times the corpus size is
    allocated to the sources by weight. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed to the others. A source's sampling rate is its target over its size.
    Each document gets ``floor(rate)`` copies, plus one if its scaled hash is below the fractional part.

    A null source is treated like any other. Sources with no positive weight or no words get no copies,
    and duplicate weight entries are summed. Null and empty texts have size 0, and long texts are not
    truncated. Sampling depends only on ``seed``, id and text, so it is deterministic across reruns and
    duplicate rows. Null ids are allowed, other columns are only passed through in ``row``, and empty
    input produces empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: DataFrame with ``source`` and ``weight`` columns.

    Returns:
        One row per row of ``docs``: the original ``row``, its ``size``, its source's ``source_size``,
        ``target`` and ``rate``, and its number of ``copies``.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            f"need a budget of 0 or more and at least one repeat; got {budget} and {max_repeats}"
        )
    sized_docs = docs.select(
        _null_safe_source_key(),
        struct("*").alias("row"),
        F.size(split_at("text", _WHITE_SPACE)).cast("long").alias("size"),
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
        ).alias("draw"),
    )
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum(col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )

    docs_with_rates = lookup(
        sized_docs,
        _with_sampling_rates(sources, budget, max_repeats),
        ["source"],
        spread_by=["draw"],
    )
    has_extra_copy = col("draw") / (1 << _RANDOM_BITS) < col("rate") - floor("rate")
    copies = floor("rate") + has_extra_copy.cast("long")
    return docs_with_rates.select(
        "row", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, with the number of copies computed by :func:`plan_mix`."""
    plan = plan_mix(docs, weights, budget=budget, max_repeats=max_repeats, seed=seed)
    return plan.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source")


def _with_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute targets and rates by water-filling until the uncapped sources absorb the remaining budget."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_repeats).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, cap)
    rate = zeroifnull(try_divide(target, size))
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))
