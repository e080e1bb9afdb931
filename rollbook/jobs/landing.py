"""Manage the landing folders where reports are delivered."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from rollbook.functions import csv_text
from rollbook.functions.paths import is_report_drop, sanitize_path
from rollbook.functions.times import timestamp_ntz_literal
from rollbook.operators.files import is_header
from rollbook.operators.lookup import lookup
from rollbook.settings import (
    ARCHIVE_DAYS,
    ARCHIVE_FOLDER,
    DEFAULT_NOW,
    SETTLE_SECONDS,
    TOP_FOLDER,
)
from rollbook.sinks.csv_parts import write_csv_parts
from rollbook.storage import materialize
from rollbook.workspace import MOVES, ROTATION, Workspace

logger = logging.getLogger(__name__)


def rotate_landing_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    archive_days: int = ARCHIVE_DAYS,
) -> DataFrame:
    """Archive top-level files, then expire archived files older than ``archive_days``.

    Writes the updated ``listing`` and the list of ``expired`` files, which the caller is responsible
    for deleting. Returns the action for each file. Other folders are never modified.
    Later jobs that use the same ``out_dir`` see the updated file locations.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return rotate(
        workspace,
        workspace.landing_listing().withColumn("now", timestamp_ntz_literal(now)),
        archive_days,
    )


def rotate(
    workspace: Workspace,
    listing: DataFrame,
    archive_days: int,
    *,
    only_arrived: bool = False,
) -> DataFrame:
    """Rotate files like :func:`rotate_landing_area`, using a per-file ``now`` and skipping files where it is null.

    Args:
        only_arrived: Also skip files that arrived after their ``now``.
    """
    if archive_days < 0:
        raise ValueError(f"archive_days must not be negative; got {archive_days}")
    folder, now = col("folder"), col("now")
    should_skip = now.isNull() | (lit(only_arrived) & (col("arrived_at") > now))
    action = (
        when(should_skip | ~folder.isin(TOP_FOLDER, ARCHIVE_FOLDER), "untouched")
        .when(col("modified_at") < now - lit(timedelta(days=archive_days)), "expired")
        .when(folder == TOP_FOLDER, "archived")
        .otherwise("kept")
    )
    is_expired = action == "expired"
    new_folder = when(action == "archived", ARCHIVE_FOLDER).when(~is_expired, folder)

    files = listing.where(folder.isNotNull()).withColumnRenamed("file_id", "drop_id")
    actions = files.select(
        "drop_id", "network_id", action.alias("action"), new_folder.alias("new_folder")
    )
    with workspace.output(ROTATION).new_version(logs=[MOVES]) as version:
        version.write(
            files.where(~is_expired).withColumn("folder", new_folder).drop("now"),
            "listing",
        )
        version.write(files.where(is_expired).drop("now"), "expired")
        version.write(actions.where(col("action").isin("archived", "expired")), MOVES)
    return actions


def latest_settled_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    settle_seconds: int = SETTLE_SECONDS,
) -> DataFrame:
    """Return each network's latest fully uploaded top-level report, or nulls if it has none.

    An upload is considered complete once the file has not been modified for ``settle_seconds``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    is_candidate = is_report_drop(workspace.settings) & (col("folder") == TOP_FOLDER)
    is_settled = col("modified_at") <= timestamp_ntz_literal(
        now - timedelta(seconds=settle_seconds)
    )
    drop_struct = struct("modified_at", col("file_id").alias("drop_id"), "file_name")
    network_summary = (
        workspace.landing_listing()
        .groupBy("network_id")
        .agg(
            F.max(when(is_candidate & is_settled, drop_struct)).alias("latest"),
            count_if(is_candidate & is_settled).alias("settled_count"),
            count_if(is_candidate & ~is_settled).alias("unsettled_count"),
        )
    )
    return network_summary.select(
        "network_id",
        "latest.drop_id",
        "latest.file_name",
        "latest.modified_at",
        "settled_count",
        "unsettled_count",
    )


def download_landing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy each landing folder's top-level files to ``staging`` unchanged and return their listing.

    A landing folder always contains its archive, so it is only downloaded once it has a second entry. Files
    are staged as ``<network_id>/<drop_id>/<file_name>``; very large ones become a directory of part files.
    Modification times are preserved where storage supports it, and are always recorded in the listing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    landing = workspace.landing()
    is_top_level = col("folder") == TOP_FOLDER
    entry_count = count_if(is_top_level) + count_distinct(
        when(~is_top_level, substring_index("folder", "/", 1))
    )
    ready_networks = materialize(
        landing.listing.groupBy("network_id")
        .agg(entry_count.alias("entries"))
        .where("entries >= 2")
    )
    files_to_copy = lookup(
        landing.listing.where(is_top_level),
        ready_networks,
        ["network_id"],
        spread_by=["file_id"],
        how="left_semi",
    )
    location = concat_ws(
        "/", "network_id", "file_id", sanitize_path("file_name", keep_hidden=True)
    ).alias("location")
    row_counts = landing.records.groupBy("file_id").agg(
        count_if(~is_header()).alias("row_count")
    )
    file_metadata = files_to_copy.select(
        "file_id", "network_id", "file_name", "modified_at", location
    )
    files = materialize(file_metadata.join(row_counts, "file_id", "left"))

    with workspace.output("staging").new_version() as version:
        copied_files = write_csv_parts(
            files, landing.records_of(files), f"{version.folder}/files", verbatim=True
        )
        staged_listing = version.write(copied_files.drop("row_count"), "listing")
    return staged_listing.select(
        col("file_id").alias("drop_id"),
        "network_id",
        "file_name",
        "modified_at",
        "size_bytes",
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the malformed records that make a delivered report unreadable.

    ``reason`` is ``bad_header`` (one row for the whole file), ``bad_quoting`` or ``too_many_fields``.
    Malformed records are written verbatim to ``quarantined``. The remaining data records of those
    reports are written to ``salvaged`` with their headers, forming valid files.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    drops = workspace.drops()
    profiles = drops.profile().select(
        "file_id", "network_id", "sound", col("width").alias("header_count")
    )
    malformed_files = drops.only(profiles.where(~col("sound")).drop("sound"))
    has_header = col("header_count").isNotNull()

    headers = malformed_files.listing.join(
        malformed_files.records.where(is_header()), "file_id", "left"
    ).withColumns(
        {"record_no": lit(0).cast("bigint"), "reason": when(~has_header, "bad_header")}
    )
    field_count = col("field_count")
    data_rows = (
        malformed_files.rows(malformed_files.listing.where(has_header))
        .withColumn("field_count", csv_text.field_count(col("record_text")))
        .withColumns(
            {
                "reason": when(field_count < 0, "bad_quoting").when(
                    field_count > col("header_count"), "too_many_fields"
                ),
                "field_count": when(field_count >= 0, field_count),
            }
        )
    )
    classified_records = materialize(
        data_rows.unionByName(headers, allowMissingColumns=True).withColumnRenamed(
            "file_id", "drop_id"
        )
    )

    key_columns = ["drop_id", "network_id", "record_no"]
    is_malformed = col("reason").isNotNull()
    with workspace.output("quarantine").new_version() as version:
        version.write(
            classified_records.where(~is_malformed).select(*key_columns, "record_text"),
            "salvaged",
        )
        quarantined_records = version.write(
            classified_records.where(is_malformed).select(
                *key_columns, "reason", "field_count", "header_count", "record_text"
            ),
            "quarantined",
        )
    if logger.isEnabledFor(logging.INFO):
        logger.info("quarantined %d records", quarantined_records.count())
    return quarantined_records
