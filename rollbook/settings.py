"""Defaults, and the settings a deployment can override through the Spark configuration."""

from __future__ import annotations

import dataclasses
import re
from datetime import datetime

from pyspark.sql import SparkSession

YEAR_COLUMN = "school_year_4_digit"
APPLICATION_ID_COLUMN = "Application_ID"

TOP_FOLDER = ""
ARCHIVE_FOLDER = "archive"

# Jobs never read the system clock, so reruns are deterministic. This year and UTC time are used
# when the caller does not provide them.
DEFAULT_YEAR = "2027"
DEFAULT_NOW = datetime(2027, 1, 1)

ARCHIVE_DAYS = 60
SETTLE_SECONDS = 30
POLL_INTERVAL_SECONDS = 30
MAX_POLLS = 60
LAST_POLL_SECONDS = (MAX_POLLS - 1) * POLL_INTERVAL_SECONDS

YEAR_PATTERN = "[0-9]{4}"


def check_year(year: str | None) -> str:
    """Return ``year`` if it is exactly four ASCII digits, else raise ``ValueError``."""
    if not isinstance(year, str) or not re.fullmatch(YEAR_PATTERN, year):
        raise ValueError(f"a school year is four digits, such as '2027'; got {year!r}")
    return year


@dataclasses.dataclass(frozen=True)
class Settings:
    """Job settings. Each field can be overridden with ``spark.rollbook.<field name>``.

    Attributes:
        report_name: Substring in the file name of every delivered report.
        current_folder: Folder for the years that are still being loaded.
        history_folder: Path prefix for the closed years.
        base_name: Prefix of yearly file names, as in ``<base_name>_<year>.csv``.
        broadcast_bytes: Maximum measured size of a table to broadcast.
        task_rows: Maximum rows per key in a single task; larger groups are split.
        split_bytes: Input split size for reading CSV files. Does not affect results.
        longest_record_bytes: Maximum record size. A CSV file with a longer record is rejected and reported.
        commit_waves: Number of commits that a publish is split into. A restart retries only the
            uncommitted waves, and each wave rereads the source.
        files_per_batch: Maximum listing files per micro-batch; 0 means no limit.
        poll_seconds: How often a stream polls for new data; 0 processes the available data and stops.
    """

    report_name: str = "Regional Automated Application Data SFTP"
    current_folder: str = "applications"
    history_folder: str = "applications_historical"
    base_name: str = "raw_data"
    broadcast_bytes: int = 64 * 1024 * 1024
    task_rows: int = 250_000
    split_bytes: int = 32 * 1024 * 1024
    longest_record_bytes: int = 64 * 1024 * 1024
    commit_waves: int = 1
    files_per_batch: int = 0
    poll_seconds: int = 0

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Load the settings from a session's configuration."""
        overrides = {}
        for field in dataclasses.fields(cls):
            raw_value = spark.conf.get(f"spark.rollbook.{field.name}", None)
            if raw_value is not None:
                overrides[field.name] = type(field.default)(raw_value)
        return cls(**overrides)
