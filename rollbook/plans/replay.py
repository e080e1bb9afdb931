"""Replay a backlog of rename requests and track column lineage.

Whether a request applies to a file depends on all earlier requests, so the replay is a fold. It runs
once per layout rather than per file, and over bounded batches of requests, so that no row ever
holds a network's whole backlog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rollbook.functions.arrays import bind, collect_map, has_duplicates
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import OrderedRows, total
from rollbook.plans.renames import (
    REQUEST_KEY,
    get_referenced_columns,
    deduplicate_pairs,
)
from rollbook.settings import Settings
from rollbook.storage import new_scratch_path, materialize

_LAYOUT_KEY = ["network_id", "layout"]
_PROGRESS_COLUMNS = ["renamed_through", "renamed_by"]
# Limit the batch size because each batch of requests is collected into a single row.
_PAIRS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a backlog of rename requests.

    Attributes:
        changes: One row per ``file_id`` and ``ordinal`` renamed at least once, with ``original_name``,
            ``final_name``, ``times_renamed``, ``last_run_id`` and ``replayed_through`` (the last
            request replayed for the file).
        skipped: ``file_id`` and the ``run_ids`` of requests skipped to avoid duplicate column names.
    """

    changes: DataFrame
    skipped: DataFrame


def replay_renames(files: DataFrame, rename_pairs: DataFrame) -> ReplayResult:
    """Apply each network's rename requests to its files in order, excluding those already processed for a file."""
    layout = struct(*_PROGRESS_COLUMNS, sort_array(collect_list("name")).alias("names"))
    file_layouts = materialize(
        get_referenced_columns(files, rename_pairs, *_PROGRESS_COLUMNS)
        .groupBy("file_id", "network_id", *_PROGRESS_COLUMNS)
        .agg(layout.alias("layout"), collect_map("name", "ordinal").alias("ordinals"))
        .drop(*_PROGRESS_COLUMNS)
    )
    # Layouts are small but expensive to process, so set the partition count explicitly instead of by data size.
    num_partitions = max(
        file_layouts.rdd.getNumPartitions(),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    layouts = (
        file_layouts.select(*_LAYOUT_KEY)
        .distinct()
        .repartition(num_partitions, xxhash64(*_LAYOUT_KEY))
    )
    states = _replay_steps(layouts, _batch_pairs(rename_pairs))

    def join_to_files(layout_results: DataFrame) -> DataFrame:
        return lookup(file_layouts, layout_results, _LAYOUT_KEY, spread_by=["file_id"])

    changed_traces = F.filter("traces", lambda trace: trace["times_renamed"] > 0)
    changes = (
        join_to_files(states.where("finished").drop("skipped"))
        .select("file_id", "ordinals", "replayed_through", inline(changed_traces))
        .withColumn("ordinal", try_element_at("ordinals", "original_name"))
        .drop("ordinals")
    )
    skipped = states.where(size("skipped") > 0).select(*_LAYOUT_KEY, "skipped")
    return ReplayResult(
        changes,
        join_to_files(skipped).select("file_id", col("skipped").alias("run_ids")),
    )


def _batch_pairs(rename_pairs: DataFrame) -> DataFrame:
    """Deduplicate the pairs and add the ``step`` in which their request is applied.

    Even steps are batches of requests. A request that exceeds the batch size is always the last in
    its batch, and is processed alone in the following odd step.
    """
    limit = min(Settings.of(rename_pairs.sparkSession).task_rows, _PAIRS_PER_BATCH)
    pairs = deduplicate_pairs(rename_pairs)
    sizes = OrderedRows.by(
        pairs.groupBy(*REQUEST_KEY).count(), ["network_id"], ["run_id"]
    ).before(earlier=total("count"))
    requests = sizes.rows().selectExpr(
        *REQUEST_KEY, f"earlier div {limit} * 2 + int(count > {limit}) AS step"
    )
    return materialize(lookup(pairs, requests, REQUEST_KEY, spread_by=["old_name"]))


def _replay_steps(layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each layout's state after every step: its ``traces``, ``skipped`` requests and ``finished`` flag.

    A network is filtered out after its last step, so one network's long backlog adds no work for the others.
    """
    spark = layouts.sparkSession
    null_run_id = lit(None).cast("bigint")
    traces = transform(
        "layout.names", lambda name: _trace_struct(name, name, lit(0), null_run_id)
    )
    last_steps = pairs.groupBy("network_id").agg(F.max("step").alias("last_step"))
    active_layouts = lookup(layouts, last_steps, ["network_id"], spread_by=["layout"])
    active_layouts = active_layouts.withColumns(
        {"replayed_through": null_run_id, "traces": traces}
    )
    scratch_path, step = new_scratch_path(spark), 0
    while step is not None:
        with_requests = _with_filtered_request if step % 2 else _with_whole_requests
        updated_layouts = _apply_requests(
            with_requests(active_layouts, pairs.where(col("step") == step))
        )
        state = updated_layouts.withColumn("finished", col("last_step") == step)
        state.write.parquet(f"{scratch_path}/{step}")
        active_layouts = (
            spark.read.schema(state.schema)
            .parquet(f"{scratch_path}/{step}")
            .where("NOT finished")
        )
        (step,) = pairs.where(col("step") > step).agg(F.min("step")).first()
    return spark.read.schema(state.schema).parquet(
        scratch_path, recursiveFileLookup=True
    )


def _with_whole_requests(layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    return lookup(
        layouts,
        _group_requests(pairs, ["network_id"]),
        ["network_id"],
        spread_by=["layout"],
        how="left",
    )


def _with_filtered_request(layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each layout to a single request, filtered to the pairs that match its current column names."""
    current_names = layouts.select(
        *_LAYOUT_KEY, explode("traces.final_name").alias("old_name")
    )
    matched_pairs = lookup(
        current_names, pairs, ["network_id", "old_name"], spread_by=["layout"]
    )
    return layouts.join(
        _group_requests(matched_pairs, _LAYOUT_KEY), _LAYOUT_KEY, "left"
    )


def _group_requests(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate pairs by ``keys`` into ``requests``, an array of (``run_id``, ``renames``) sorted by ``run_id``."""
    requests = pairs.groupBy(*keys, "run_id").agg(
        collect_map("old_name", "new_name").alias("renames")
    )
    # Map types are not orderable, so sorting needs an explicit comparator.
    sorted_requests = array_sort(
        collect_list(struct("run_id", "renames")),
        lambda left, right: when(left["run_id"] < right["run_id"], -1).otherwise(1),
    )
    return requests.groupBy(*keys).agg(sorted_requests.alias("requests"))


def _apply_requests(layouts: DataFrame) -> DataFrame:
    initial_state = struct("traces", _empty_run_ids().alias("skipped"))
    final_state = coalesce(
        aggregate("requests", initial_state, _apply_request), initial_state
    )
    last_request = coalesce(array_max("requests.run_id"), "replayed_through").alias(
        "replayed_through"
    )
    return layouts.select(
        *_LAYOUT_KEY, "last_step", last_request, inline(array(final_state))
    )


def _apply_request(state: Column, request: Column) -> Column:
    run_id = request["run_id"]
    renames = request["renames"]

    def update_trace(trace: Column) -> Column:
        new_name = try_element_at(renames, trace["final_name"])
        updated_trace = _trace_struct(
            trace["original_name"], new_name, trace["times_renamed"] + 1, run_id
        )
        return when(new_name != trace["final_name"], updated_trace).otherwise(trace)

    def apply_or_skip(traces: Column) -> Column:
        skipped_state = state.withField(
            "skipped", array_append(state["skipped"], run_id)
        )
        return when(has_duplicates(traces["final_name"]), skipped_state).otherwise(
            state.withField("traces", traces)
        )

    already_processed = (run_id <= col("layout.renamed_through")) | array_contains(
        "layout.renamed_by", run_id
    )
    affects_layout = arrays_overlap(state["traces"]["final_name"], map_keys(renames))
    next_state = bind(transform(state["traces"], update_trace), apply_or_skip)
    return when(already_processed | ~affects_layout, state).otherwise(next_state)


def _trace_struct(
    original_name: Column, final_name: Column, times_renamed: Column, run_id: Column
) -> Column:
    return struct(
        original_name.alias("original_name"),
        final_name.alias("final_name"),
        times_renamed.alias("times_renamed"),
        run_id.alias("last_run_id"),
    )


def _empty_run_ids() -> Column:
    return array().cast("array<bigint>")
