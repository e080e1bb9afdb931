"""Schema drift audits that compare delivered report headers with the contract and with each other."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    length,
    map_from_arrays,
    nullifzero,
    size,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from rollbook.functions.arrays import string_array_literal
from rollbook.functions.csv_text import to_csv_record
from rollbook.operators import drift
from rollbook.operators.ordered import with_previous
from rollbook.plans.ingest import get_latest_reports
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def drop_header_drift(
    spark: SparkSession, data_dir: str, *, side: str | None = None
) -> DataFrame:
    """Return each delivered report's missing and unexpected columns relative to the contract.

    Set ``side`` to ``missing`` or ``unexpected`` to return only that kind. Only headers are parsed.
    """
    workspace = Workspace(spark, data_dir)
    headers = (
        workspace.drops()
        .headers()
        .select(col("file_id").alias("drop_id"), "network_id", "names")
    )
    if side is None:
        return drift.detect_contract_drift(headers, workspace.contract)
    return drift.detect_one_sided_drift(
        headers,
        workspace.contract,
        missing=side == drift.MISSING,
        unexpected=side == drift.UNEXPECTED,
    )


def header_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct header with its delivery count, network count and first and last modification times.

    Headers are compared by column names and order, ignoring optional quotes and a byte-order mark.
    """
    return (
        Workspace(spark, data_dir)
        .drops()
        .valid_headers()
        .groupBy("names")
        .agg(
            count("*").alias("drop_count"),
            count_distinct("network_id").alias("network_count"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .select(
            to_csv_record("names").alias("header_text"),
            size("names").alias("column_count"),
            "*",
        )
        .drop("names")
    )


def header_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns ``added``, ``removed`` or ``moved`` between each endpoint's consecutive deliveries.

    A column has moved if its rank among the shared columns changes, so inserting a column does not
    mark all subsequent columns as moved. Reports without a valid header are skipped.
    """
    partition_by = ["network_id", "endpoint"]
    order_by = ["modified_at", "file_id"]
    headers = materialize(
        Workspace(spark, data_dir)
        .drops()
        .valid_headers()
        .select(*partition_by, *order_by, "names")
    )
    old, new = col("previous.names"), col("names")
    shared_new = array_intersect(new, old)
    shared_old = array_intersect(old, new)
    moved = zip_with(
        shared_new,
        shared_old,
        lambda new_name, old_name: when(new_name != old_name, new_name),
    )
    changes = {
        "added": array_except(new, old),
        "removed": array_except(old, new),
        "moved": array_compact(moved),
    }
    columns_by_change = map_from_arrays(
        string_array_literal(changes), array(*changes.values())
    )

    def find_position(names: Column) -> Column:
        return nullifzero(array_position(names, col("column_name"))).cast("int")

    return (
        with_previous(headers, partition_by, order_by, carry=["names"])
        .where(old != new)
        .select("*", explode(columns_by_change).alias("change", "changed"))
        .withColumn("column_name", explode("changed"))
        .select(
            col("file_id").alias("drop_id"),
            col("previous.file_id").alias("previous_drop_id"),
            "column_name",
            "change",
            find_position(old).alias("old_position"),
            find_position(new).alias("new_position"),
        )
    )


def unmapped_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return usage statistics for columns in the networks' latest reports that are not in the contract.

    ``plain_name`` flags names that need no sanitizing, ``too_long`` flags names that need shortening,
    and ``case_clash`` flags names that differ from a known name only by case.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    contract = workspace.contract
    known_names = concat(contract.raw_names(), contract.canonical_names())
    latest_reports = get_latest_reports(workspace.drops())
    unknown_columns = when(
        col("sound"), drift.findings(drift.UNEXPECTED, "names", known_names)
    )
    files = materialize(
        latest_reports.profile().select(
            "file_id", "row_count", unknown_columns.alias("unknown")
        )
    )
    populated_counts = latest_reports.count_values(
        files, col("unknown.ordinal"), workspace.tokens.is_filled
    )

    name = col("column_name")
    return (
        files.select("file_id", "row_count", inline("unknown"))
        .join(populated_counts, ["file_id", "ordinal"], "left")
        .groupBy("column_name")
        .agg(
            count("*").alias("network_count"),
            F.sum("row_count").alias("row_count"),
            zeroifnull(F.sum("value_count")).alias("filled_count"),
        )
        .withColumns(
            {
                "plain_name": name.rlike(r"\A[A-Za-z_][A-Za-z0-9_]*\z"),
                "too_long": length(name)
                > max(map(len, contract.columns.values()), default=0),
                "case_clash": array_contains(
                    transform(known_names, _ascii_lower), _ascii_lower(name)
                ),
            }
        )
    )


def _ascii_lower(name: Column) -> Column:
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)
