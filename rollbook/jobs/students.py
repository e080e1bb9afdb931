"""Resolve student identities across school years and across portal and SIS IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    struct,
    to_json,
)

from rollbook.operators.components import connected_components
from rollbook.operators.exports import APPLICATION_KEY
from rollbook.operators.lookup import lookup
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def link_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications by student using connected components.

    Two applications in a network are linked if any of their rows share a ``portal_student_id`` or a
    ``sis_student_id``, and links are transitive. Returns every application with its group's size and
    first application, ordered by school year and then application ID.
    """
    workspace = Workspace(spark, data_dir)
    null_tokens = workspace.tokens
    student_ids = array(
        *(
            null_tokens.clean(col(name))
            for name in ("portal_student_id", "sis_student_id")
        )
    )
    student_id_rows = materialize(
        workspace.table("report_rows")
        .where(null_tokens.is_filled(col("application_id")))
        .select(*APPLICATION_KEY, posexplode(student_ids).alias("system", "student_id"))
        .distinct()
        .withColumns(
            {
                "graph": col("network_id"),
                "node": to_json(array("school_year", "application_id")),
            }
        )
    )
    members = materialize(
        student_id_rows.select(*APPLICATION_KEY, "graph", "node")
        .distinct()
        .join(
            connected_components(_build_student_id_edges(student_id_rows)),
            ["graph", "node"],
            "left",
        )
        .select(*APPLICATION_KEY, coalesce("root", "node").alias("root"))
    )

    group_keys = ["network_id", "root"]
    member_keys = ["school_year", "application_id"]
    groups = members.groupBy(*group_keys).agg(
        F.min(struct(*member_keys)).alias("first"), count("*").alias("group_size")
    )
    return lookup(
        members, materialize(groups), group_keys, spread_by=member_keys
    ).select(
        *APPLICATION_KEY,
        col("first.school_year").alias("first_school_year"),
        col("first.application_id").alias("first_application_id"),
        "group_size",
    )


def _build_student_id_edges(student_id_rows: DataFrame) -> DataFrame:
    """Link applications sharing a student ID to their minimum node, which avoids generating all pairs."""
    student_keys = ["graph", "system", "student_id"]
    rows_with_id = student_id_rows.where(col("student_id").isNotNull())
    id_stats = rows_with_id.groupBy(*student_keys).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    shared_ids = materialize(id_stats.where("holders > 1"))
    return lookup(rows_with_id, shared_ids, student_keys, spread_by=["node"]).where(
        col("node") != col("other")
    )
