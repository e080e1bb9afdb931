"""Read a folder of CSV files as a :class:`~rollbook.operators.files.FileSet`.

The folder contains one sub-folder per network, named by network id::

    landing/17/<report>.csv               published/17/applications/raw_data_2027.csv
    landing/17/archive/<report>.csv       published/17/applications_historical/raw_data_2025.csv

Spark's file sources skip empty files and names that start with ``.`` or ``_``, and replace invalid
UTF-8 bytes, so tasks list and read the files with PyArrow instead. All files are read in splits,
regardless of size. Only one metadata row per split is shuffled, never the records themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    regexp_substr,
    sequence,
    struct,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.functions.times import to_utc_ntz
from rollbook.operators.files import FileSet
from rollbook.operators.ordered import OrderedRows, max_aggregate, total
from rollbook.settings import Settings
from rollbook.sources.csv_splits import (
    RECORD_TOO_LONG,
    SPLIT_SCAN_SCHEMA,
    read_records,
    survey,
)
from rollbook.storage import arrow_uri, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLITS_PER_TASK, _FILES_PER_TASK = 4, 1_000
_ENTRY_SCHEMA = pa.schema(
    {"location": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)
_RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized, recursive listing of the files in ``folder``, including hidden and empty ones.

    Returns:
        ``file_id``, stable until the file is modified or moved; ``location``, relative to ``folder`` and
        parsed into ``network_id`` (null if not numeric) and ``path``; ``modified_at``; ``size_bytes``.
    """
    entries = spark.createDataFrame(
        [("", None, None)], from_arrow_schema(_ENTRY_SCHEMA)
    )
    for recursive in (False, True):
        expand_folders = partial(_list_entries, arrow_uri(spark, folder), recursive)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism if recursive else 1
        )
        entries = entries.mapInArrow(expand_folders, entries.schema)
    return materialize(
        entries.where(col("size_bytes").isNotNull()).select(
            xxhash64(lit(folder), "location", "modified", "size_bytes").alias(
                "file_id"
            ),
            "location",
            regexp_substr("location", lit(r"\A-?[0-9]+(?=/)"))
            .try_cast("bigint")
            .alias("network_id"),
            regexp_replace("location", r"\A[^/]*/", "").alias("path"),
            to_utc_ntz(timestamp_micros("modified")).alias("modified_at"),
            "size_bytes",
        )
    )


def read_csv_files(listing: DataFrame, folder: str) -> FileSet:
    """Read the listed files as consecutively numbered records, skipping blank ones except a file's first record.

    Adds a ``problem`` column to the listing, which is null unless the file is unreadable: ``not_utf8``,
    ``record_too_long``, or ``missing`` or ``changed`` if the stored file no longer matches the listing.

    Args:
        listing: ``file_id``, ``location`` relative to ``folder``, and ``size_bytes``. Evaluated more than once.
    """
    spark = listing.sparkSession
    settings = Settings.of(listing.sparkSession)
    uri = arrow_uri(spark, folder)
    size = col("size_bytes")
    (estimated_tasks,) = listing.agg(
        F.sum(size / (settings.split_bytes * _SPLITS_PER_TASK) + 1 / _FILES_PER_TASK)
    ).first()
    num_tasks = max(int(estimated_tasks or 0), spark.sparkContext.defaultParallelism)

    start = explode(
        sequence(lit(0), greatest(size - 1, lit(0)), lit(settings.split_bytes))
    ).alias("start")
    splits = listing.select("file_id", "location", "size_bytes", start)
    splits = splits.withColumn(
        "end", least(col("start") + settings.split_bytes, size)
    ).repartition(num_tasks)
    split_stats = splits.mapInArrow(
        partial(survey, uri, settings.longest_record_bytes),
        from_arrow_schema(SPLIT_SCAN_SCHEMA),
    )
    ranges = materialize(
        _compute_record_ranges(materialize(split_stats), settings.longest_record_bytes)
    )

    file_errors = (
        ranges.where(col("problem").isNotNull())
        .groupBy("file_id")
        .agg(F.min("problem").alias("problem"))
    )
    valid_ranges = ranges.where("records > 0").join(file_errors, "file_id", "left_anti")
    header_ranges = valid_ranges.where("first_no = 0").withColumn(
        "end", col("first_end")
    )

    def read(byte_ranges: DataFrame) -> DataFrame:
        return byte_ranges.repartition(num_tasks).mapInArrow(
            partial(read_records, uri), _RECORD_SCHEMA
        )

    return FileSet(
        listing.join(file_errors, "file_id", "left"),
        read(valid_ranges),
        first_records=read(header_ranges),
    )


def _list_entries(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and expand each folder entry (null size) into its contents."""
    file_system, root = FileSystem.from_uri(uri)
    prefix = f"{root.rstrip('/')}/"
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in (
            batch["location"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            infos = file_system.get_file_info(
                FileSelector(prefix + folder, allow_not_found=True, recursive=recursive)
            )
            rows = [
                {
                    "location": info.path.removeprefix(prefix),
                    "size_bytes": info.size,
                    "modified": (info.mtime_ns or 0) // 1000,
                }
                for info in infos
                if info.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _compute_record_ranges(split_stats: DataFrame, max_record_bytes: int) -> DataFrame:
    """Compute the byte range of the records ending in each split, and the first one's number and end offset.

    A split either preserves, toggles or resets the quote state. Its initial state is therefore determined by
    the last preceding reset (the anchor) and the number of toggles since, both of which are running aggregates.
    """
    opens_quote = col("outside.ends_inside")
    stays_open = col("inside.ends_inside")
    anchor = struct("start", (col("flips") + opens_quote.cast("int")).alias("parity"))
    starts_in_quotes = (col("flips") + zeroifnull("anchor.parity")) % 2 == 1
    stats = when(starts_in_quotes, col("inside")).otherwise(col("outside"))
    longest = greatest(stats["first_end"] - zeroifnull("resumes"), stats["longest"])
    return (
        OrderedRows.by(split_stats, ["file_id"], ["start"])
        .before(flips=total((opens_quote & ~stays_open).cast("int")))
        .before(anchor=max_aggregate(when(opens_quote == stays_open, anchor)))
        .before(
            first_no=total(stats["records"]), resumes=max_aggregate(stats["last_end"])
        )
        .rows()
        .select(
            *("file_id", "location", "size_bytes", "first_no"),
            zeroifnull("resumes").alias("start"),
            stats["last_end"].alias("end"),
            stats["first_end"].alias("first_end"),
            stats["records"].alias("records"),
            coalesce(
                "problem", when(longest > max_record_bytes, RECORD_TOO_LONG)
            ).alias("problem"),
        )
    )
