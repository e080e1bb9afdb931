"""Read-only audits that profile history files and preview the impact of rewriting them.

Pass the ``out_dir`` of earlier jobs to audit the files with those jobs' changes applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rollbook.functions import paths
from rollbook.functions.arrays import zip_with_ordinals
from rollbook.operators import drift
from rollbook.operators.files import explode_cells
from rollbook.operators.lookup import lookup
from rollbook.plans.alignment import profile_history_with_targets
from rollbook.settings import DEFAULT_YEAR, YEAR_COLUMN
from rollbook.storage import materialize
from rollbook.workspace import Workspace

# Patterns for values already corrupted by numeric coercion, and for values that it would corrupt.
_FLOAT_COERCED_PATTERN = r"\A(?:[0-9]+\.0|[0-9](?:\.[0-9]+)?e\+[0-9]+)\z"
_COERCION_RISK_PATTERN = r"\A(?:[0-9]{16,}|0[0-9]+)\z"


def history_file_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the files and rows that a history rewrite would process or skip, per network."""
    workspace = Workspace(spark, data_dir, out_dir)
    is_history = paths.is_history_file(workspace.settings)
    is_valid = col("sound")
    return (
        workspace.stored()
        .profile()
        .groupBy("network_id")
        .agg(
            count_if(is_history).alias("history_files"),
            count_if(paths.is_under_history(workspace.settings) & ~is_history).alias(
                "ignored_files"
            ),
            count_if(is_history & ~is_valid).alias("broken_files"),
            count_if(is_history & is_valid & (col("row_count") == 0)).alias(
                "empty_files"
            ),
            F.sum(when(is_history & is_valid, col("row_count")).otherwise(0)).alias(
                "row_count"
            ),
        )
    )


def history_header_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Preview the columns that aligning each history file to the schema of ``year`` would add or drop.

    A ``missing`` column would be added empty. An ``unexpected`` column would be dropped, and
    ``values_lost`` counts its populated values.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    findings = concat(
        drift.findings(drift.MISSING, "target", "names"),
        drift.findings(drift.UNEXPECTED, "names", "target"),
    )
    dropped_columns = F.filter(
        "findings", lambda finding: finding["side"] == drift.UNEXPECTED
    )
    counts = _findings_with_counts(
        workspace,
        year,
        findings,
        dropped_columns["ordinal"],
        workspace.tokens.is_filled,
    )
    values_lost = when(col("side") == drift.UNEXPECTED, col("value_count")).otherwise(0)
    return counts.select(
        "file_id",
        "network_id",
        "side",
        "column_name",
        "ordinal",
        values_lost.alias("values_lost"),
    )


def external_table_mismatches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Find history columns that an external table would misread by applying the schema of ``year`` by position.

    ``misread_values`` counts the fields that would appear under the wrong column name. The warehouse
    does not recognize null tokens, so every non-empty field is counted.
    """
    name_pairs = arrays_zip(
        col("target").alias("expected_name"), col("names").alias("found_name")
    )
    mismatches = F.filter(
        transform(name_pairs, lambda pair, index: pair.withField("ordinal", index + 1)),
        lambda pair: ~pair["expected_name"].eqNullSafe(pair["found_name"]),
    )
    workspace = Workspace(spark, data_dir, out_dir)
    counts = _findings_with_counts(
        workspace, year, mismatches, col("findings.ordinal"), lambda value: value != ""
    )
    return counts.select(
        "file_id",
        "ordinal",
        "expected_name",
        "found_name",
        col("value_count").alias("misread_values"),
    )


def history_number_damage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the zip codes and ids that were, or would be, corrupted by numeric coercion, per file and column.

    *Damaged* values look like ``2134.0`` or ``1.2e+18``. Values *at risk* have a leading zero or exceed
    double precision. Values are not repaired because the lost digits are unrecoverable.
    """
    history = Workspace(spark, data_dir, out_dir).history()
    value = col("value")
    is_damaged = value.rlike(_FLOAT_COERCED_PATTERN)
    is_at_risk = value.rlike(_COERCION_RISK_PATTERN)
    # ":" sorts right after "9", so the range check limits regex matching to values that start with a digit.
    counts = (
        explode_cells(history.data_records())
        .where(value.between("0", ":") & (is_damaged | is_at_risk))
        .groupBy("file_id", "ordinal")
        .agg(
            count_if(is_damaged).alias("damaged_count"),
            count_if(is_at_risk).alias("at_risk_count"),
        )
    )
    return counts.join(history.sound_files(), "file_id").select(
        "file_id",
        try_element_at("names", "ordinal").alias("column_name"),
        "damaged_count",
        "at_risk_count",
        "row_count",
    )


def history_year_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each history file's year column matches the year in its filename.

    Returns one row per file and year value. ``verdict`` is ``no_column``, ``no_value``, ``no_path_year``,
    ``ok`` or ``mismatch``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    history = workspace.history()
    files = history.sound_files().select(
        "file_id",
        "network_id",
        "names",
        paths.path_year().alias("path_year"),
        array_contains("names", YEAR_COLUMN).alias("has_column"),
    )
    stamped_year = col("stamped_year")
    path_year = col("path_year")
    verdict = (
        when(~col("has_column"), "no_column")
        .when(stamped_year.isNull(), "no_value")
        .when(path_year.isNull(), "no_path_year")
        .when(stamped_year == path_year, "ok")
        .otherwise("mismatch")
    )
    return (
        history.select(files, {"stamped_year": YEAR_COLUMN}, workspace.tokens)
        .groupBy("file_id", "network_id", "path_year", "stamped_year", "has_column")
        .agg(count("*").alias("row_count"))
        .withColumn("verdict", verdict)
        .drop("has_column")
    )


def history_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the fill rate, distinct count and maximum length per year and column across all networks."""
    workspace = Workspace(spark, data_dir, out_dir)
    history = workspace.history().where(paths.path_year().isNotNull())
    files = history.sound_files().select(
        "file_id", paths.path_year().alias("path_year"), "names", "row_count"
    )
    group_key = ["path_year", "column_name"]

    column_totals = (
        files.withColumn("column_name", explode("names"))
        .groupBy(*group_key)
        .agg(count("*").alias("file_count"), F.sum("row_count").alias("row_count"))
    )
    # Attach only the header hash to each record, then look up column names by hash and ordinal.
    hashed_files = files.withColumn("layout", xxhash64("names"))
    layouts = hashed_files.select("layout", "names").distinct()
    names = materialize(
        layouts.select(
            "layout", inline(zip_with_ordinals("names")).alias("ordinal", "column_name")
        )
    )
    records = history.rows(hashed_files.select("file_id", "path_year", "layout"))
    populated_cells = explode_cells(records, "path_year", "layout", "record_no").where(
        workspace.tokens.is_filled(col("value"))
    )
    value_stats = (
        lookup(
            populated_cells,
            names,
            ["layout", "ordinal"],
            spread_by=["file_id", "record_no"],
        )
        .groupBy(*group_key)
        .agg(
            count("*").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    return (
        column_totals.join(value_stats, group_key, "left")
        .fillna(0, ["filled_count", "distinct_count"])
        .withColumn("fill_rate", try_divide("filled_count", "row_count"))
        .select(
            *group_key,
            "file_count",
            "row_count",
            "filled_count",
            "fill_rate",
            "distinct_count",
            "max_length",
        )
    )


def _findings_with_counts(
    workspace: Workspace,
    year: str,
    findings: Column,
    ordinals: Column,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per finding in each valid history file, with the ``value_count`` at the finding's ordinal."""
    stored = workspace.stored()
    profiles = profile_history_with_targets(stored, workspace.settings, year)
    files = materialize(
        profiles.select(
            "file_id", "network_id", when(col("sound"), findings).alias("findings")
        )
    )
    return (
        files.select("file_id", "network_id", inline("findings"))
        .join(
            stored.count_values(files, ordinals, predicate),
            ["file_id", "ordinal"],
            "left",
        )
        .fillna(0, ["value_count"])
    )
