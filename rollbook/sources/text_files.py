"""Read many small text files, each in its own directory.

Spark's file sources launch a task for every directory they list and collect all paths on the driver.
With one directory per network, listing takes far longer than reading, so the listing stays in a DataFrame here.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.storage import arrow_uri

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 1 << 20
_TEXT_SCHEMA = pa.schema({"location": pa.string(), "text": pa.string()})


def read_text_files(
    listing: DataFrame, base_dir: str, *, whole: bool = False
) -> DataFrame:
    """Return ``location`` and ``text`` for each non-blank line, or each non-blank file if ``whole`` is set.

    Args:
        listing: The ``location`` of each file, relative to ``base_dir``.
    """
    read_partition = partial(
        _read_partition, arrow_uri(listing.sparkSession, base_dir), whole
    )
    return listing.select("location").mapInArrow(
        read_partition, from_arrow_schema(_TEXT_SCHEMA)
    )


def _read_partition(
    uri: str, whole: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = FileSystem.from_uri(uri)
    for location in (
        path for batch in batches for path in batch["location"].to_pylist()
    ):
        with file_system.open_input_file(
            f"{base_dir}/{location}"
        ) as file, BufferedReader(file) as reader:
            for raw_records in (
                [[reader.read()]]
                if whole
                else iter(partial(reader.readlines, _BATCH_BYTES), [])
            ):
                texts = [record.decode() for record in raw_records if record.strip()]
                yield pa.record_batch(
                    [[location] * len(texts), texts], schema=_TEXT_SCHEMA
                )
