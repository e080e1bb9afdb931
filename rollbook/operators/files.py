"""Query and profile a collection of CSV files stored as a listing table and a records table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.contract import NullTokens
from rollbook.functions import csv_text
from rollbook.functions.arrays import (
    bind,
    zip_with_ordinals,
    find_ordinals,
    select_by_ordinals,
    string_array_literal,
    unpack_columns,
)
from rollbook.operators.lookup import (
    fits_broadcast,
    lookup,
    prune_by_ids,
    split_by_keys,
)
from rollbook.settings import Settings
from rollbook.storage import materialize

# A task can group this many cells in memory, even if all are distinct.
_CELLS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class FileSet:
    """A collection of CSV files, each with its own header.

    Work is parallelized by record rather than by file, so a large file is read by as many tasks as
    hold its records.

    Attributes:
        listing: One row per file: ``file_id`` and any other file metadata.
        records: ``file_id``, ``record_no`` (0 for the header) and ``record_text``. It may contain
            records of unlisted files; they never appear in a result.
        splits: The number of tasks that read ``records``, if known.
        narrowed: Whether the listing was filtered, making it worth pruning ``records`` before parsing.
        first_records: The header records, for a source where filtering for them would require a full scan.
    """

    listing: DataFrame
    records: DataFrame
    splits: int | None = None
    narrowed: bool = False
    first_records: DataFrame | None = None

    def where(self, condition: Column) -> FileSet:
        """Return the files whose listing row satisfies ``condition``."""
        return replace(self, listing=self.listing.where(condition), narrowed=True)

    def listed(self, listing: DataFrame) -> FileSet:
        """Return a file set with a different listing over the same records."""
        return replace(self, listing=listing)

    def only(self, selected_files: DataFrame, *, read_once: bool = False) -> FileSet:
        """Like :meth:`listed`, for a small subset of the files: other records are pruned where possible.

        Args:
            read_once: Materialize the selected records, for a job that makes several passes over them. A scan
                can skip the other files only if few are selected, so each pass might otherwise be a full scan.
        """
        selected_files = materialize(selected_files)
        records = prune_by_ids(self.records, selected_files, "file_id")
        # If nothing was pruned, a materialized copy would be no smaller than its source.
        if read_once and records is not self.records:
            records = materialize(records)
        return replace(self, listing=selected_files, records=records, narrowed=False)

    def headers(self) -> DataFrame:
        """Return the listing with ``names``, the file's column names, null if its header is invalid."""
        return self._with_names(self.listing)

    def valid_headers(self) -> DataFrame:
        """Return the rows of :meth:`headers` with non-null ``names``."""
        # A filter would be pushed down below the parsing, causing every header to be parsed twice.
        return self.headers().withColumn(
            "names", explode(array_compact(array("names")))
        )

    def row_counts(self) -> DataFrame:
        """Return the listing with ``row_count``, the number of data records per file. Nothing is parsed."""
        counts = (
            self.records.where(is_data())
            .groupBy("file_id")
            .agg(count("*").alias("row_count"))
        )
        return self.listing.join(counts, "file_id", "left").fillna(0, ["row_count"])

    def outlines(self) -> DataFrame:
        """Return :meth:`valid_headers` with ``row_count``, materialized. No data record is parsed."""
        return materialize(self.listed(self.row_counts()).valid_headers())

    def profile(self, *, names: bool = True, count_records: bool = False) -> DataFrame:
        """Validate the records of the listed files and add per-file statistics to the listing.

        Adds ``names`` as in :meth:`headers`, the column count ``width``, ``row_count``, ``last_record_no``
        and ``sound``. ``sound`` is true if the header is valid and no data record violates the quoting
        rules or has more fields than the header. Only one row per file and task is shuffled.

        Args:
            names: If false, omit that column. Headers then need no shuffle, so they are validated
                in the same scan as the other records.
            count_records: Also add ``record_count``, the number of non-header records, including blank ones.
        """
        text = col("record_text")
        checked = self._listed_records.withColumn(
            "fields", when(is_data(), csv_text.field_count(text))
        )
        stats = {
            "row_count": count("fields"),
            "last_record_no": F.max("record_no"),
            "fewest": F.min("fields"),
            "most": F.max("fields"),
        }
        if count_records:
            stats["record_count"] = count_if(~is_header())

        def with_file_stats(records: DataFrame, **extra: Column) -> DataFrame:
            per_file = records.groupBy("file_id").agg(
                *(expr.alias(name) for name, expr in (stats | extra).items())
            )
            return self.listing.join(per_file, "file_id", "left").fillna(0, list(stats))

        if names:
            files = self._with_names(with_file_stats(checked)).withColumn(
                "width", array_size("names")
            )
        else:
            checked = checked.withColumn(
                "width", when(is_header(), array_size(csv_text.header_names(text)))
            )
            # A duplicated header record yields two rows for its file, as it does with names=True.
            widths = array_repeat(F.max("width"), count_if(is_header()).cast("int"))
            files = with_file_stats(checked, width=widths).withColumn(
                "width", explode_outer("width")
            )
        is_valid = (
            col("width").isNotNull()
            & (col("fewest") >= 0)
            & (col("most") <= col("width"))
        )
        return files.withColumn("sound", is_valid).drop("fewest", "most")

    def sound_files(self) -> DataFrame:
        """Return the rows of :meth:`profile` for well-formed files, materialized."""
        return materialize(self.profile()).where("sound")

    def records_of(self, files: DataFrame) -> DataFrame:
        """Return all records of materialized ``files``, including headers and blank records."""
        return lookup(
            self.records,
            files.select("file_id"),
            ["file_id"],
            spread_by=["record_no"],
            how="left_semi",
        )

    def data_records(self) -> DataFrame:
        """Return the non-header, non-blank records, ready to be split into fields."""
        return self._dealt_records(self._listed_records).where(is_data())

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the data records of ``files``, each joined to its file's row.

        ``files`` is read more than once, so derive it from a materialized table.
        """
        # Filtering after the join lets hot key detection read only the id column.
        return lookup(
            self._dealt_records(self.records),
            files,
            ["file_id"],
            spread_by=["record_no"],
        ).where(is_data())

    def select(
        self, files: DataFrame, columns: Mapping[str, str], null_tokens: NullTokens
    ) -> DataFrame:
        """Read columns by header name from files of any layout into a single table.

        Args:
            files: Well-formed files with ``file_id``, ``names`` and any columns to pass through.
            columns: Maps each output column to its header name. The output is null if a file lacks
                the column or the value is missing.
        """
        with_ordinals = files.withColumn(
            "_ordinals", find_ordinals("names", string_array_literal(columns.values()))
        ).drop("names")
        values = select_by_ordinals(
            csv_text.fields(col("record_text")), "_ordinals", null_tokens.clean
        )
        rows = (
            self.rows(materialize(with_ordinals))
            .withColumn("_values", values)
            .drop("record_text", "_ordinals")
        )
        return unpack_columns(rows, "_values", list(columns))

    def count_values(
        self, files: DataFrame, ordinals: Column, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count matching values in selected columns of ``files``; other files are not parsed.

        Args:
            ordinals: The 1-based column positions to check, for each row of ``files``.
            predicate: The condition a value must satisfy to be counted.

        Returns:
            ``file_id``, ``ordinal`` and ``value_count``, for non-zero counts only.
        """
        requested = files.select("file_id", ordinals.alias("ordinals")).where(
            size("ordinals") > 0
        )
        matching_ordinals = bind(
            csv_text.fields(col("record_text")),
            lambda values: F.filter(
                "ordinals", lambda ordinal: predicate(try_element_at(values, ordinal))
            ),
        )
        matches = self.rows(requested).select(
            "file_id", explode(matching_ordinals).alias("ordinal")
        )
        return matches.groupBy("file_id", "ordinal").agg(
            count("*").alias("value_count")
        )

    def filled_cells(
        self, files: DataFrame, null_tokens: NullTokens, *passthrough: str
    ) -> DataFrame:
        """Return the non-missing cells of :func:`explode_cells`, with the ``passthrough`` columns of ``files``.

        ``files`` must have ``names``. A malformed record yields one row with a null ``ordinal`` instead,
        so a single pass both reads the values and identifies malformed files.
        """
        return _explode_filled_cells(
            self.rows(
                files.select("file_id", *passthrough, size("names").alias("width"))
            ),
            null_tokens,
            passthrough,
        )

    def gathered_cells(
        self, files: DataFrame, null_tokens: NullTokens, *passthrough: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`filled_cells` separately for files that fit in one task and for larger files.

        Small files are partitioned by ``file_id`` before their records are exploded, so no grouping, window
        or join within a file shuffles them again. Large files are split across tasks. The partition count
        scales with the cell count to keep partition sizes bounded.
        """
        spark = files.sparkSession
        widths = files.select("file_id", *passthrough, size("names").alias("width"))
        records = prune_by_ids(self.records, files, "file_id")
        cell_count = col("records") * zeroifnull("width")
        is_large = (cell_count > _CELLS_PER_TASK) | (
            col("records") > Settings.of(spark).task_rows
        )
        counts = (
            records.groupBy("file_id")
            .agg(count("*").alias("records"))
            .join(widths, "file_id", "left")
        )
        sizes = materialize(
            counts.select("file_id", cell_count.alias("cells"), is_large.alias("long"))
        )
        cell_totals = sizes.agg(
            *(
                F.sum(when(condition, col("cells")))
                for condition in (col("long"), ~col("long"))
            )
        ).first()
        cores = spark.sparkContext.defaultParallelism
        large_partitions, small_partitions = (
            cores * (1 + (total or 0) // (cores * _CELLS_PER_TASK))
            for total in cell_totals
        )

        large_ids = sizes.where("long").select("file_id")
        large_records, small_records = split_by_keys(
            records.where(is_data()), large_ids, spread_by=["record_no"]
        )
        large_records = lookup(
            large_records,
            widths.join(large_ids, "file_id", "left_semi"),
            ["file_id"],
            spread_by=["record_no"],
        )
        # Salting would split a file's records across partitions, and no small file is a hot key.
        small_widths = (
            broadcast(widths) if fits_broadcast(widths) else widths.hint("merge")
        )
        return (
            _explode_filled_cells(
                small_records.repartition(small_partitions, "file_id").join(
                    small_widths, "file_id"
                ),
                null_tokens,
                passthrough,
            ),
            _explode_filled_cells(
                large_records.repartition(large_partitions, *_locality_keys()),
                null_tokens,
                passthrough,
            ),
        )

    @cached_property
    def _listed_records(self) -> DataFrame:
        return (
            prune_by_ids(self.records, self.listing, "file_id")
            if self.narrowed
            else self.records
        )

    def _with_names(self, files: DataFrame) -> DataFrame:
        """Add each file's header, parsed into ``names``."""
        header_records = (
            self.records.where(is_header())
            if self.first_records is None
            else self.first_records
        )
        headers = header_records.select("file_id", col("record_text").alias("header"))
        # Force a sort-merge join: headers compress so well that Spark would broadcast a table of any size.
        files = self._dealt_out(
            files.join(headers.hint("merge"), "file_id", "left"), xxhash64("file_id")
        )
        return files.withColumn("names", csv_text.header_names(col("header"))).drop(
            "header"
        )

    def _dealt_records(self, records: DataFrame) -> DataFrame:
        return self._dealt_out(records, *_locality_keys())

    def _dealt_out(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition ``rows`` evenly across the cores if the records are read in a single wave of tasks.

        Spark sizes tasks by compressed bytes. This text compresses so well, and so unevenly, that one
        task can get most of a small table, and parsing costs far more than shuffling. With many waves
        the load balances itself, so large inputs are not shuffled.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return (
            rows.repartition(cores, *keys)
            if self.splits is not None and self.splits < 2 * cores
            else rows
        )


def explode_cells(records: DataFrame, *passthrough: str) -> DataFrame:
    """Return one row per field: ``file_id``, the ``passthrough`` columns, 1-based ``ordinal`` and ``value``.

    No header is needed. Aggregate by file and ordinal first, then join the column names to the
    much smaller result.
    """
    return _explode_fields(records, csv_text.fields(col("record_text")), passthrough)


def _locality_keys() -> tuple[str, Column]:
    """Return partition keys that colocate adjacent records, so tasks can still pre-aggregate by file."""
    return "file_id", F.expr("record_no div 128")


def _explode_filled_cells(
    records: DataFrame, null_tokens: NullTokens, passthrough: Sequence[str]
) -> DataFrame:
    cells = _explode_fields(
        records, csv_text.checked_fields(col("record_text"), col("width")), passthrough
    )
    return cells.where(col("ordinal").isNull() | null_tokens.is_filled(col("value")))


def _explode_fields(
    records: DataFrame, fields: Column, passthrough: Sequence[str]
) -> DataFrame:
    # Exploding a precomputed column keeps the generator in whole-stage codegen. The outer variant avoids
    # an inferred non-empty filter, which would parse every record again.
    parsed = records.select("file_id", *passthrough, fields.alias("fields"))
    exploded = parsed.select(
        "file_id", *passthrough, posexplode_outer("fields").alias("ordinal", "value")
    )
    return exploded.withColumn("ordinal", col("ordinal") + 1)


def is_header() -> Column:
    """Return whether a record is the first in its file."""
    return col("record_no") == 0


def is_data() -> Column:
    """Return whether a record is neither the header nor blank."""
    return ~is_header() & ~csv_text.is_blank(col("record_text"))


def explode_header_columns(files: DataFrame, *passthrough: str) -> DataFrame:
    """Explode ``names`` into rows of ``file_id``, the ``passthrough`` columns, 1-based ``ordinal`` and ``name``."""
    return files.select("file_id", *passthrough, inline(zip_with_ordinals("names")))


def get_latest_files(
    listing: DataFrame, keys: list[str], time_column: str
) -> DataFrame:
    """Return the latest listing row per key by ``time_column``, breaking ties by highest ``file_id``."""
    other_columns = [
        name for name in listing.columns if name not in (*keys, time_column, "file_id")
    ]
    latest = listing.groupBy(*keys).agg(
        F.max(struct(time_column, "file_id", *other_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*")
