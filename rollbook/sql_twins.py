"""Reference implementations of the jobs in DuckDB SQL, which the tests compare the Spark results against.

Each query is named after its job and lives in the ``sql`` directory next to it. The queries are written
for readability, run on a single machine, and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame


def get_equivalent_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return a query over the input tables equivalent to ``job`` with default arguments, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_ctes_file = files("rollbook.sources") / "sql" / "parsed_files.sql"
    return f"{shared_ctes_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
