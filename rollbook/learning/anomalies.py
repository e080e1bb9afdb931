"""Quarantine well-formed reports that deviate from their historical baseline."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    nullifzero,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from rollbook.operators.files import explode_header_columns
from rollbook.operators.ordered import OrderedRows, max_aggregate, total
from rollbook.storage import materialize
from rollbook.workspace import HELD_BACK, Workspace

_SERIES_KEYS = ["network_id", "endpoint"]
_TIME_ORDER = ["modified_at", "file_id"]


@dataclass(frozen=True)
class Tolerances:
    """Thresholds for how far a report may deviate from the baseline.

    Attributes:
        smallest_ratio: Lower bound on the ratio of row count to baseline. Applications accumulate,
            so even a modest decrease is suspicious.
        largest_ratio: Upper bound on that ratio. Growth is normal, so only spikes are flagged.
        fill_shift: Minimum decrease in a column's fill rate to flag. Increases are ignored because
            columns fill up as applications progress; misaligned values still lower some column's rate.
        fill_deviations: Minimum size of that decrease in standard errors, so that sampling noise in
            small reports does not cause false positives.
    """

    smallest_ratio: float = 0.7
    largest_ratio: float = 4.0
    fill_shift: float = 0.25
    fill_deviations: float = 4.5


def detect_abnormal_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerances: Tolerances = Tolerances(),
    approved: Collection[int] = (),
) -> DataFrame:
    """Compare each well-formed report with earlier reports for the same network, endpoint and season.

    The baseline row count is that of the largest earlier report, and a column's baseline fill rate is
    pooled over all earlier reports. Both are computed in two passes, the second excluding outliers from
    the first, so a fault that lasts for weeks does not become the baseline. The verdict uses only data
    available on arrival and is the first match of ``empty``, ``no_history``, ``too_small``, ``too_large``,
    ``fill_shift`` and ``ok``.

    Reports flagged ``held_back`` are written to a quarantine list that every ingest applies when given
    ``hold``. A report that was ever ``approved`` in this ``out_dir`` is not quarantined and starts a new
    season, resetting the baseline, so approve the first report of each new school year.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    approvals = workspace.output("approvals")
    if approved:
        approvals.append_new(
            spark.createDataFrame(
                [(file_id,) for file_id in set(approved)], "file_id bigint"
            ),
            ["file_id"],
        )
    drops = workspace.drops()
    files = drops.outlines()
    cell_counts = materialize(
        drops.filled_cells(files, workspace.tokens)
        .groupBy("file_id", "ordinal")
        .count()
    )
    valid_files = materialize(
        files.join(cell_counts.where(col("ordinal").isNull()), "file_id", "left_anti")
    )
    reports = _with_seasons(valid_files, approvals.history())

    report_sizes = reports.drop("names")
    fill_counts = materialize(_count_filled_values(reports, cell_counts))
    verdicts = report_sizes.withColumn("verdict", lit("ok"))
    for _ in range(2):
        verdicts = materialize(
            _compute_verdicts(report_sizes, fill_counts, verdicts, tolerances)
        )

    result = verdicts.select(
        col("file_id").alias("drop_id"),
        *(*_SERIES_KEYS, "modified_at", "row_count"),
        col("usual_row_count").cast("double"),
        (col("row_count") / col("usual_row_count")).alias("size_ratio"),
        size("shifted").alias("shifted_count"),
        array_join("shifted", ", ").alias("shifted_columns"),
        "verdict",
        (~_is_trusted()).alias("held_back"),
    )
    workspace.output(HELD_BACK).commit(result.where("held_back"))
    return result


def _is_trusted() -> Column:
    return col("verdict").isin("ok", "no_history") | col("approved")


def _with_seasons(files: DataFrame, approvals: DataFrame | None) -> DataFrame:
    """Add an ``approved`` flag and ``season``, the inclusive running count of approved reports in the series."""
    reports = files.select(*_SERIES_KEYS, *_TIME_ORDER, "row_count", "names")
    if approvals is None:
        return reports.withColumns({"approved": lit(False), "season": lit(0)})
    reports_with_approval = reports.join(
        approvals.withColumn("approved", lit(True)), "file_id", "left"
    ).fillna(False, ["approved"])
    season_start_flag = col("approved").cast("int")
    running_counts = (
        OrderedRows.by(reports_with_approval, _SERIES_KEYS, _TIME_ORDER)
        .before(season=total(season_start_flag))
        .rows()
    )
    return running_counts.withColumn("season", col("season") + season_start_flag)


def _count_filled_values(reports: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Return one row per column of each non-empty report, with its count of populated values as ``filled``."""
    columns = explode_header_columns(
        reports.where("row_count > 0"),
        *_SERIES_KEYS,
        "season",
        "modified_at",
        "row_count",
    )
    return columns.join(
        cell_counts.withColumnRenamed("count", "filled"), ["file_id", "ordinal"], "left"
    ).fillna(0, ["filled"])


def _compute_verdicts(
    report_sizes: DataFrame,
    fill_counts: DataFrame,
    previous_verdicts: DataFrame,
    tolerances: Tolerances,
) -> DataFrame:
    """Evaluate each report against earlier ones in its season, using ``previous_verdicts`` to exclude outliers."""
    trusted_flags = previous_verdicts.select("file_id", _is_trusted().alias("trusted"))
    row_count = col("row_count")
    baseline_row_count = col("usual_row_count")
    is_trusted = col("trusted")
    shifted_columns = (
        OrderedRows.by(
            fill_counts.join(trusted_flags, "file_id"),
            [*_SERIES_KEYS, "season", "name"],
            _TIME_ORDER,
        )
        .before(
            usual_filled=total(when(is_trusted, col("filled"))),
            usual_rows=total(when(is_trusted, row_count)),
        )
        .rows()
        .where(_has_fill_rate_dropped(tolerances))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(struct("ordinal", "name")))["name"].alias("shifted")
        )
    )
    noise_margin = sqrt(baseline_row_count)
    verdict = (
        when(row_count == 0, "empty")
        .when(baseline_row_count.isNull(), "no_history")
        .when(
            (row_count < baseline_row_count * tolerances.smallest_ratio)
            & (row_count < baseline_row_count - noise_margin),
            "too_small",
        )
        .when(
            row_count > (baseline_row_count + noise_margin) * tolerances.largest_ratio,
            "too_large",
        )
        .when(size("shifted") > 0, "fill_shift")
        .otherwise("ok")
    )
    # An undersized report cannot raise the running maximum, so only spikes need to be excluded.
    spike_flags = previous_verdicts.select(
        "file_id", (col("verdict") == "too_large").alias("leaps")
    )
    return (
        OrderedRows.by(
            report_sizes.join(spike_flags, "file_id"),
            [*_SERIES_KEYS, "season"],
            _TIME_ORDER,
        )
        .before(
            usual_row_count=max_aggregate(when(~col("leaps"), nullifzero(row_count)))
        )
        .rows()
        .join(shifted_columns, "file_id", "left")
        .withColumn("shifted", coalesce("shifted", array()))
        .withColumn("verdict", verdict)
    )


def _has_fill_rate_dropped(tolerances: Tolerances) -> Column:
    """Check whether a column's fill rate is significantly below its baseline, using a two-proportion z-test."""
    filled_count = col("filled")
    row_count = col("row_count")
    baseline_filled = col("usual_filled")
    baseline_rows = nullifzero("usual_rows")
    rate_decrease = baseline_filled / baseline_rows - filled_count / row_count
    pooled_rate = (filled_count + baseline_filled) / (row_count + baseline_rows)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_rows)
    )
    return (rate_decrease >= tolerances.fill_shift) & (
        rate_decrease >= standard_error * tolerances.fill_deviations
    )
