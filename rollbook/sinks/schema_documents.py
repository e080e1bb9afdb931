"""Write schema documents for a warehouse's external table, declaring every column as a nullable string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    to_json,
    when,
)

from rollbook.sinks.text_files import write_text_files

SCHEMA_FILE_NAME = "schema.json"
MODE = "NULLABLE"
TYPE = "STRING"

# The next entry or the document footer writes the closing brace, so the last entry has no trailing comma.
_OPEN_ENTRY = f"""\
  {{
    "name": %s,
    "mode": "{MODE}",
    "type": "{TYPE}",
    "description": "",
    "fields": []"""
_CLOSE_ENTRY = "  },\n"
_CLOSE_DOCUMENT = "  }\n]"
_LAST_POSITION = 2**63 - 1


def write_schema_documents(columns: DataFrame, folder: str) -> DataFrame:
    """Lazily write ``<network_id>/schema.json`` per network; the write runs when the returned listing is evaluated.

    Args:
        columns: ``network_id``, ``ordinal`` (1-based) and ``name``. Evaluated more than once.
    """
    part_key = col("network_id").alias("file_id"), lit(0).alias("part")
    networks = columns.where(col("ordinal") == 1)
    json_name = regexp_extract(to_json(array("name")), r"(?s)\A\[(.*)\]\z", 1)
    prefix = when(col("ordinal") > 1, _CLOSE_ENTRY).otherwise("[\n")
    entry = concat(prefix, format_string(_OPEN_ENTRY, json_name))
    lines = columns.select(
        *part_key, col("ordinal").alias("position"), entry.alias("text")
    ).unionByName(
        networks.select(
            *part_key,
            lit(_LAST_POSITION).alias("position"),
            lit(_CLOSE_DOCUMENT).alias("text"),
        )
    )
    path = format_string(f"%d/{SCHEMA_FILE_NAME}", "file_id")
    return write_text_files(
        networks.select(*part_key).withColumn("path", path), lines, folder
    ).select(
        col("file_id").alias("network_id"),
        concat(lit(f"{folder}/"), path).alias("path"),
        (col("line_count") - 1).alias("column_count"),
    )
