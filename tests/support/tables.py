"""Build small input tables for tests. All data is synthetic."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.settings import YEAR_COLUMN, Settings
from rollbook.sources.tables import SCHEMAS

REPORT = f"{Settings.report_name}.csv"
CURRENT = "applications/raw_data_{}.csv"
HISTORY = "applications_historical/raw_data_{}.csv"
REPORT_COLUMNS = [
    "application_id",
    "portal_student_id",
    "sis_student_id",
    "school_applying_to",
    "grade_applying_to",
    "application_status",
    "last_update_date",
    "notes",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    **SCHEMAS,
    "report_rows": "network_id bigint, school_year string, exported_at timestamp_ntz, row_no bigint,"
    " received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in REPORT_COLUMNS),
}
TABLE_NAMES = list(_SCHEMAS)


def day(days, **offset):
    """Return the timestamp at the given offset from 2026-11-01."""
    return datetime(2026, 11, 1) + timedelta(days=days, **offset)


class Tables:
    """Builder for all input tables. Each :meth:`write` appends the rows added since the previous call."""

    def __init__(self, columns=None, tokens=("", "NA", "None")):
        columns = columns or {"Application_ID": "Application_ID", "zip-code": "Zip"}
        entries = {YEAR_COLUMN: YEAR_COLUMN, **columns}.items()
        self.rows = defaultdict(list)
        self.rows["column_map"] = [
            (raw, ordinal, canonical)
            for ordinal, (raw, canonical) in enumerate(entries, 1)
        ]
        self.rows["null_tokens"] = [(token,) for token in tokens]
        self._written = {}

    def drop(
        self,
        *records,
        network=1,
        endpoint=None,
        folder="",
        name=REPORT,
        modified=day(0),
        arrived=None,
    ):
        drop_id = len(self.rows["landing_files"]) + 1
        self.rows["landing_files"].append(
            (drop_id, network, endpoint, folder, name, modified, arrived or modified)
        )
        self.rows["landing_records"] += _number_records(drop_id, records)
        return drop_id

    def stored(self, path, *records, network=1, updated=day(0), area="stored"):
        file_id = len(self.rows[f"{area}_files"]) + 1
        self.rows[f"{area}_files"].append((file_id, network, path, updated))
        self.rows[f"{area}_records"] += _number_records(file_id, records)
        return file_id

    def republished(self, path, *records, **kwargs):
        return self.stored(path, *records, area="republished", **kwargs)

    def run(self, started=day(0), *, network=1, year="2027", flags=(), renames=()):
        run_id = len(self.rows["job_runs"]) + 1
        flag_values = (
            flag in flags for flag in ("warehouse", "align", "tracker", "schema")
        )
        self.rows["job_runs"].append((run_id, network, started, year, *flag_values))
        self.rows["rename_pairs"] += [
            (run_id, ordinal, network, *pair) for ordinal, pair in enumerate(renames, 1)
        ]
        return run_id

    def export(
        self, exported, *rows, network=1, year="2026", first_row_no=1, received=None
    ):
        for row_no, row in enumerate(rows, first_row_no):
            values = (row.get(name) for name in REPORT_COLUMNS)
            self.rows["report_rows"].append(
                (network, year, exported, row_no, received or exported, *values)
            )

    def write(self, folder):
        for name, ddl in _SCHEMAS.items():
            start = self._written.get(name)
            rows = self.rows[name][start:]
            if rows or start is None:
                schema = pa.schema(
                    (column, _ARROW_TYPES[dtype])
                    for column, dtype in map(str.split, ddl.split(","))
                )
                table_dir = Path(folder) / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                table = pa.Table.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema
                )
                pq.write_table(
                    table, table_dir / f"part-{len(self.rows[name]):06d}.parquet"
                )
                self._written[name] = len(self.rows[name])
        return str(folder)


def _number_records(file_id, records):
    """Assign record numbers with gaps that vary by file. ``None`` marks a missing record."""
    return [
        (file_id, index * (1 + file_id % 3), text)
        for index, text in enumerate(records)
        if text is not None
    ]
