"""Write many text files to paths taken from the data.

Spark's partitioned writer generates its own file names and commits by moving folders sequentially
from a single process, which takes longer than the write itself once there are thousands. Instead, Spark
shuffles and sorts the lines, and each task writes slices of its Arrow buffers directly to storage.

Each file is written atomically and its content is deterministic, so lost, retried or duplicate tasks
produce the same output.
"""

from __future__ import annotations

import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.functions.times import epoch_micros
from rollbook.storage import arrow_uri, create_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On object stores a PUT is atomic, whereas a move requires a copy.
_OBJECT_STORES = {"s3", "gcs"}
_WRITE_STATS_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("file_id", "part", "line_count", "size_bytes")
)


def write_text_files(parts: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Lazily write one file per row of ``parts``. The write runs when an action is called on the result.

    Args:
        parts: ``file_id``, ``part`` and ``path``, relative to ``folder``. An optional ``modified_at`` sets
            the file's modification time where the file system supports it.
        lines: ``file_id``, ``part``, ``position`` and ``text``. Every line's part must be in ``parts``.

    Returns:
        One row per ``file_id`` with ``line_count`` (lines with a position above 0), ``size_bytes`` and
        ``part_sizes``, ordered by part.
    """
    modified = (
        epoch_micros("modified_at")
        if "modified_at" in parts.columns
        else lit(None).cast("bigint")
    )
    part_metadata = parts.select("file_id", "part", "path", modified.alias("modified"))
    line = coalesce(concat("text", lit("\n")), lit("")).cast("binary").alias("line")
    sorted_lines = (
        part_metadata.unionByName(
            lines.select("file_id", "part", "position", "text"),
            allowMissingColumns=True,
        )
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("position"))
        .select(
            *part_metadata.columns, (zeroifnull("position") > 0).alias("counted"), line
        )
    )
    create_folder(parts.sparkSession, folder)
    write = partial(_write_partition, arrow_uri(parts.sparkSession, folder))
    write_stats = sorted_lines.mapInArrow(write, from_arrow_schema(_WRITE_STATS_SCHEMA))
    return write_stats.groupBy("file_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("size_bytes").alias("size_bytes"),
        sort_array(collect_list(struct("part", "size_bytes")))["size_bytes"].alias(
            "part_sizes"
        ),
    )


def _write_partition(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    write_stats = []
    for (file_id, part), chunks in groupby(
        chain.from_iterable(map(_split_batch_by_part, batches)),
        itemgetter("file_id", "part"),
    ):
        first_chunk = next(chunks)
        if first_chunk["path"] is None:
            raise ValueError(f"part {part} of file {file_id} has lines but no path")
        path = f"{folder}/{first_chunk['path']}"
        stats = {"file_id": file_id, "part": part, "line_count": 0}
        stats["size_bytes"] = _write_file(
            file_system, path, _iter_contents(chain([first_chunk], chunks), stats)
        )
        if first_chunk["modified"] is not None and file_system.type_name == "local":
            os.utime(path, ns=(first_chunk["modified"] * 1000,) * 2)
        write_stats.append(stats)
    yield pa.RecordBatch.from_pylist(write_stats, _WRITE_STATS_SCHEMA)


def _split_batch_by_part(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield one chunk per output part in the batch, with its first row's values, ``line_count`` and ``content``."""
    file_ids = batch["file_id"].to_numpy()
    parts = batch["part"].to_numpy()
    key_changed = (file_ids[1:] != file_ids[:-1]) | (parts[1:] != parts[:-1])
    bounds = np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
    lines = batch["line"].cast(pa.large_binary())
    _, offsets, data = lines.buffers()
    chunk_offsets = np.frombuffer(offsets, np.int64)[lines.offset + bounds]
    line_counts = np.add.reduceat(
        batch["counted"].to_numpy(zero_copy_only=False), bounds[:-1], dtype=np.int64
    )
    first_rows = batch.drop_columns(["counted", "line"]).take(bounds[:-1]).to_pylist()
    for first_row, line_count, (start, end) in zip(
        first_rows, line_counts, pairwise(chunk_offsets)
    ):
        yield first_row | {"line_count": line_count, "content": data[start:end]}


def _iter_contents(chunks: Iterable[dict], stats: dict) -> Iterator[pa.Buffer]:
    for chunk in chunks:
        stats["line_count"] += chunk["line_count"]
        yield chunk["content"]


def _write_file(
    file_system: FileSystem, path: str, contents: Iterator[pa.Buffer]
) -> int:
    """Write to a hidden temp file and move it into place. On object stores, PUT a single buffer directly."""
    first_buffers = list(islice(contents, 2))
    if len(first_buffers) == 1 and file_system.type_name in _OBJECT_STORES:
        return _put(file_system, path, first_buffers)
    parent = posixpath.dirname(path)
    file_system.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
    size = _put(file_system, temp_path, chain(first_buffers, contents))
    file_system.move(temp_path, path)
    return size


def _put(file_system: FileSystem, path: str, contents: Iterable[pa.Buffer]) -> int:
    with file_system.open_output_stream(path, compression=None) as output:
        size = sum(map(output.write, contents))
    stored_size = file_system.get_file_info(path).size
    if stored_size != size:
        raise OSError(
            f"storage holds {stored_size} of the {size} bytes written to {path}"
        )
    return size
