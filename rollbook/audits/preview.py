"""Dry run of the next ingest against the currently published year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_remove,
    array_size,
    array_union,
    col,
    explode,
    lit,
    struct,
    when,
    zip_with,
)

from rollbook.contract import NullTokens
from rollbook.functions import csv_text
from rollbook.functions.arrays import has_duplicates, find_ordinals, select_by_ordinals
from rollbook.operators.files import FileSet
from rollbook.plans.alignment import get_current_files
from rollbook.plans.ingest import get_latest_reports
from rollbook.settings import APPLICATION_ID_COLUMN, DEFAULT_YEAR, YEAR_COLUMN
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def publish_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Return the applications that loading the latest report would add, remove or change in ``year``.

    ``changed_columns`` counts differences in the shared columns. A network is compared only if
    both of its files are valid and have the application id column.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stored = workspace.stored()
    current = stored.only(get_current_files(stored.listing, workspace.settings, year))
    latest_reports = get_latest_reports(workspace.drops())
    renamed = latest_reports.profile().withColumn(
        "names", workspace.contract.rename("names")
    )
    file_pairs = materialize(
        _get_side_profiles(current.profile(), "old").join(
            _get_side_profiles(renamed, "new"), "network_id"
        )
    ).dropna()

    old_records = _get_side_records(current, file_pairs, "old", workspace.tokens)
    new_records = _get_side_records(latest_reports, file_pairs, "new", workspace.tokens)
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    column_diffs = zip_with(
        "old.values", "new.values", lambda old, new: when(~old.eqNullSafe(new), True)
    )
    return (
        old_records.unionByName(new_records, allowMissingColumns=True)
        .groupBy("network_id", "application_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where(~col("old.values").eqNullSafe(col("new.values")))
        .select(
            "network_id",
            "application_id",
            change_type.alias("change"),
            array_size(array_compact(column_diffs)).alias("changed_columns"),
        )
    )


def _get_side_profiles(profiles: DataFrame, side: str) -> DataFrame:
    """Return each network's file id and column names as a struct aliased to ``side``, or null if not comparable."""
    is_comparable = (
        col("sound")
        & array_contains("names", APPLICATION_ID_COLUMN)
        & ~has_duplicates("names")
    )
    return profiles.select(
        "network_id", when(is_comparable, struct("file_id", "names")).alias(side)
    )


def _get_side_records(
    files: FileSet, file_pairs: DataFrame, side: str, null_tokens: NullTokens
) -> DataFrame:
    """Return the record number and shared column values for one side's records that have an application id."""
    shared_columns = array_remove(
        array_intersect("old.names", "new.names"), YEAR_COLUMN
    )
    columns = array_union(array(lit(APPLICATION_ID_COLUMN)), shared_columns)
    file_ordinals = file_pairs.select(
        "network_id",
        f"{side}.file_id",
        find_ordinals(f"{side}.names", columns).alias("ordinals"),
    )
    values = select_by_ordinals(
        csv_text.fields(col("record_text")), "ordinals", null_tokens.clean
    )
    return (
        files.rows(materialize(file_ordinals))
        # The generator blocks predicate pushdown, so the id filter does not parse each record again.
        .withColumn("values", explode(array(values)))
        .select(
            "network_id",
            col("values")[0].alias("application_id"),
            struct("record_no", "values").alias(side),
        )
        .where(col("application_id").isNotNull())
    )
