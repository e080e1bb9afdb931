"""Detect schema drift between a header and its expected columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from rollbook.contract import Contract

MISSING = "missing"
UNEXPECTED = "unexpected"


def findings(side: str, names: Column | str, known_names: Column | str) -> Column:
    """Return a ``struct<side, ordinal, column_name>`` for each of ``names`` not in ``known_names``, in order."""
    return transform(
        array_except(names, known_names),
        lambda name: struct(
            lit(side).alias("side"),
            array_position(names, name).cast("int").alias("ordinal"),
            name.alias("column_name"),
        ),
    )


def detect_contract_drift(headers: DataFrame, contract: Contract) -> DataFrame:
    """Replace each row's ``names`` with one row per finding: ``side``, ``ordinal`` and ``column_name``.

    A name is *unexpected* if the contract has no such raw name; the ordinal is its position in the
    header. A published name is *missing* if the report would lack it after being stamped and
    renamed; the ordinal is its position in the contract. Null ``names`` produce no rows.
    """
    return _explode_findings(
        headers, concat(_missing_columns(contract), _unexpected_columns(contract))
    )


def detect_one_sided_drift(
    headers: DataFrame,
    contract: Contract,
    *,
    missing: bool = False,
    unexpected: bool = False,
) -> DataFrame:
    """Return one side of :func:`detect_contract_drift`. Exactly one of the two flags must be set."""
    if missing == unexpected:
        raise ValueError("ask for exactly one side: missing or unexpected")
    return _explode_findings(
        headers,
        _missing_columns(contract) if missing else _unexpected_columns(contract),
    )


def _missing_columns(contract: Contract) -> Column:
    missing = findings(
        MISSING, contract.canonical_names(), contract.published_names("names")
    )
    return transform(
        missing,
        lambda finding: finding.withField(
            "ordinal", contract.ordinal_at(finding["ordinal"])
        ),
    )


def _unexpected_columns(contract: Contract) -> Column:
    return findings(UNEXPECTED, "names", contract.raw_names())


def _explode_findings(headers: DataFrame, drift_findings: Column) -> DataFrame:
    return headers.select("*", inline(drift_findings)).drop("names")
