"""Successive full report snapshots that are already parsed into columns.

An *export* is one report: the rows of ``report_rows`` with the same network, school year and
``exported_at``. Rows may be duplicated or arrive late. If an export lists an id more than once,
the row with the highest ``row_no`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, struct, when

from rollbook.operators.ordered import OrderedRows, min_aggregate
from rollbook.storage import materialize

YEAR_KEY = ["network_id", "school_year"]
EXPORT_KEY = [*YEAR_KEY, "exported_at"]
APPLICATION_KEY = [*YEAR_KEY, "application_id"]

_METADATA_COLUMNS = {*EXPORT_KEY, "row_no", "received_at"}


def report_columns(report_rows: DataFrame) -> list[str]:
    """Return the report's column names, excluding metadata columns."""
    return [name for name in report_rows.columns if name not in _METADATA_COLUMNS]


def build_export_sequence(rows: DataFrame) -> DataFrame:
    """Return the distinct exports in ``rows`` with ``next_exported_at``, null for a year's last export."""
    latest_first = OrderedRows.by(
        rows.select(*EXPORT_KEY).distinct(), YEAR_KEY, [desc("exported_at")]
    )
    return materialize(
        latest_first.before(next_exported_at=min_aggregate("exported_at")).rows()
    )


def merge_periods(periods: DataFrame, keys: list[str], state_column: str) -> DataFrame:
    """Merge each key's adjacent periods that have the same ``state_column``, using null-safe equality.

    Periods run from ``valid_from`` to ``valid_to``, null if still open, and must not overlap. Each key
    is processed by one task, which is safe for an application: it has at most one period per export.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")

    def build_boundary(time_column: str) -> Column:
        return struct(col(time_column).alias("time"), state_column)

    merges_with_previous = (
        lag(build_boundary("valid_to"))
        .over(window)
        .eqNullSafe(build_boundary("valid_from"))
    )
    merges_with_next = (
        lead(build_boundary("valid_from"))
        .over(window)
        .eqNullSafe(build_boundary("valid_to"))
    )
    return (
        periods.withColumns(
            {
                "_begins": when(~merges_with_previous, col("valid_from")),
                "_ends": ~merges_with_next,
            }
        )
        .withColumn("valid_from", F.max("_begins").over(window))
        .where("_ends")
        .drop("_begins", "_ends")
    )
