"""Data quality checks and snapshot diffs for successive full exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.functions.arrays import pack_columns, string_array_literal
from rollbook.operators.exports import (
    APPLICATION_KEY,
    EXPORT_KEY,
    YEAR_KEY,
    build_export_sequence,
    report_columns,
)
from rollbook.operators.lookup import lookup
from rollbook.workspace import Workspace

# 2^14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of applications ``added``, ``removed`` or ``changed`` between consecutive exports.

    Returns one row per added or removed application, and one row per differing column for changed ones.
    Each input row is replicated to both comparisons involving its export, so a single aggregation
    deduplicates ids and pairs the old and new rows.
    """
    workspace = Workspace(spark, data_dir)
    rows = workspace.table("report_rows")
    null_tokens = workspace.tokens
    columns = report_columns(rows)
    rows_with_id = rows.where(null_tokens.is_filled(col("application_id")))
    packed_rows = rows_with_id.select(
        *APPLICATION_KEY, "exported_at", "row_no", pack_columns(columns).alias("values")
    )
    paired_rows = (
        lookup(
            packed_rows,
            _pair_consecutive_exports(rows),
            EXPORT_KEY,
            spread_by=["row_no"],
        )
        .groupBy(*YEAR_KEY, col("compared_at").alias("exported_at"), "application_id")
        .agg(
            max_by("values", when(~col("is_later"), col("row_no"))).alias("old"),
            max_by("values", when(col("is_later"), col("row_no"))).alias("new"),
        )
        .where(~col("old").eqNullSafe(col("new")))
    )

    value_pairs = arrays_zip(
        string_array_literal(columns).alias("column_name"),
        null_tokens.clean_all("old").alias("old_value"),
        null_tokens.clean_all("new").alias("new_value"),
    )
    column_diffs = F.filter(
        value_pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        paired_rows.select(
            *EXPORT_KEY,
            "application_id",
            change_type.alias("change"),
            inline_outer(column_diffs),
        )
        .where((col("change") != "changed") | col("column_name").isNotNull())
        .fillna("application_id", ["column_name"])
        .select(
            *EXPORT_KEY,
            "application_id",
            "column_name",
            "change",
            "old_value",
            "new_value",
        )
    )


def repeated_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting application ids per export to check that the id is a usable key.

    A duplicate id conflicts if its rows differ in any report column. Redelivered rows count once.
    Report columns are hashed map-side to avoid shuffling wide rows.
    """
    workspace = Workspace(spark, data_dir)
    rows = workspace.table("report_rows")
    null_tokens = workspace.tokens
    # xxhash64 skips nulls, so replace missing values with empty strings to preserve column positions.
    row_hash = xxhash64(
        transform(pack_columns(report_columns(rows)), null_tokens.blank)
    )
    application_id = null_tokens.clean(col("application_id"))
    has_id = col("application_id").isNotNull()
    return (
        rows.select(
            *EXPORT_KEY,
            "row_no",
            application_id.alias("application_id"),
            row_hash.alias("digest"),
        )
        .distinct()
        .groupBy(*EXPORT_KEY, "application_id")
        .agg(
            count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflicts"),
        )
        .groupBy(*EXPORT_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_id, 0).otherwise(col("rows"))).alias("missing_id_rows"),
            count_if(has_id).alias("distinct_ids"),
            count_if(has_id & (col("rows") > 1)).alias("repeated_ids"),
            count_if(has_id & col("conflicts")).alias("conflicting_ids"),
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated row count and approximate distinct count per school year and report column.

    Unused columns have zero counts, and a jump between years suggests a column's meaning changed.
    Each task shuffles only one HyperLogLog sketch per year and column.
    """
    workspace = Workspace(spark, data_dir)
    rows = workspace.table("report_rows")
    columns = report_columns(rows)

    def aggregate_per_column(sql_template: str) -> Column:
        agg_exprs = (
            sql_template.format(f"cells[{index}]") for index in range(len(columns))
        )
        return expr(f"array({', '.join(agg_exprs)})")

    cleaned = rows.select(
        "school_year", workspace.tokens.clean_all(pack_columns(columns)).alias("cells")
    )
    yearly_stats = cleaned.groupBy("school_year").agg(
        aggregate_per_column("count({})").alias("filled_count"),
        aggregate_per_column(
            f"hll_sketch_estimate(hll_sketch_agg({{}}, {_SKETCH_BITS}))"
        ).alias("approx_distinct"),
    )
    column_stats = arrays_zip(
        string_array_literal(columns).alias("column_name"),
        "filled_count",
        "approx_distinct",
    )
    return yearly_stats.select("school_year", inline(column_stats))


def _pair_consecutive_exports(rows: DataFrame) -> DataFrame:
    """Return one row per export in each consecutive pair, with the later export's timestamp as ``compared_at``."""

    def tag_export(timestamp_column: str, is_later: bool) -> Column:
        return struct(
            col(timestamp_column).alias("exported_at"), lit(is_later).alias("is_later")
        )

    sides = inline(
        array(tag_export("exported_at", False), tag_export("next_exported_at", True))
    )
    return (
        build_export_sequence(rows)
        .dropna()
        .select(*YEAR_KEY, col("next_exported_at").alias("compared_at"), sides)
    )
