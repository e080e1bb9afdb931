"""Schema drift alerts for reports whose columns no longer match the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from rollbook.operators.drift import detect_contract_drift
from rollbook.operators.lookup import prune_by_ids
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.storage import materialize
from rollbook.streaming.follow import stream_landing_reports, follow
from rollbook.workspace import Workspace

_ALERT_KEY = ["network_id", "side", "column_name"]
_CHECKED = "checked"


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one alert per network and ``missing`` or ``unexpected`` column into ``drift_alerts``; return the table.

    The first report with the drift creates the alert; later ones update its count and last arrival time.
    The IDs of checked reports are committed atomically with the alerts, so no report is counted twice.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = KeyedTable(workspace.output("drift_alerts"), _ALERT_KEY)

    def upsert_alerts(batch_df: DataFrame) -> None:
        existing_alerts = table.read(concerning=batch_df)
        if existing_alerts is not None:
            batch_df = batch_df.join(
                prune_by_ids(table.folder.history(_CHECKED), batch_df, "file_id"),
                "file_id",
                "left_anti",
            )
        alerts = detect_contract_drift(
            workspace.landing().only(batch_df).headers(), workspace.contract
        ).select(
            *_ALERT_KEY,
            col("file_id").alias("first_drop_id"),
            col("arrived_at").alias("first_arrived_at"),
            col("arrived_at").alias("last_arrived_at"),
            lit(1).alias("drop_count"),
        )
        if existing_alerts is not None:
            alerts = materialize(alerts)
            alerts = alerts.unionByName(
                existing_alerts.join(alerts, _ALERT_KEY, "left_semi")
            )
        table.upsert(
            _merge_alerts(alerts), append={_CHECKED: batch_df.select("file_id")}
        )

    stream = stream_landing_reports(workspace).select(
        "file_id", "network_id", "arrived_at"
    )
    follow(workspace, "drift_alerts", stream, upsert_alerts)
    return table.read()


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_ALERT_KEY).agg(
        min_by("first_drop_id", struct("first_arrived_at", "first_drop_id")).alias(
            "first_drop_id"
        ),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        F.sum("drop_count").alias("drop_count"),
    )
