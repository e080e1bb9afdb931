"""Running aggregates, lags and as-of joins that do not require a whole key to fit in one task.

A window partitioned by network sorts that network on one core. Here the rows are range-partitioned
by key *and* sort order, so a large key is split into consecutive partitions (slices). Each slice is
aggregated independently, then combined with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.storage import materialize

_SLICE = "_slice"
_KEY = "_key"


@dataclass(frozen=True)
class Aggregate:
    """An aggregate whose partial results over two ranges of rows can be combined."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str


def total(value: Column | str) -> Aggregate:
    """Return an aggregate for the sum of ``value``, which is 0 over no rows."""
    return Aggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), value
    )


def max_aggregate(value: Column | str) -> Aggregate:
    """Return an aggregate for the maximum non-null ``value``."""
    return Aggregate(F.max, greatest, value)


def min_aggregate(value: Column | str) -> Aggregate:
    """Return an aggregate for the minimum non-null ``value``."""
    return Aggregate(F.min, least, value)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Null is treated as a regular key value."""

    sliced: DataFrame
    order: Sequence[Column | str]
    slice_count: int

    @classmethod
    def by(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedRows:
        """Range-partition ``rows`` by key and ``order``. Tied rows share a slice, so end ``order`` with an id."""
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        sliced = materialize(partitioned)
        return cls(
            sliced.withColumn(_KEY, struct(*keys)), order, sliced.rdd.getNumPartitions()
        )

    def before(self, **aggregates: Aggregate) -> OrderedRows:
        """Add one column per keyword, aggregated over the preceding rows of the same key."""
        slice_window = _preceding_rows_window([_SLICE, _KEY], self.order)
        partials = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        preceding = dict.fromkeys(aggregates, lit(None))
        if self.slice_count > 1:
            partials = partials.join(
                broadcast(self._carried(aggregates)), [_SLICE, _KEY], "left"
            )
            preceding = col("_carried")
        combined = {
            name: agg.combine(col(name), preceding[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=partials.withColumns(combined).drop("_carried"))

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal ones."""
        return self.sliced.drop(_SLICE, _KEY)

    def _carried(self, aggregates: dict[str, Aggregate]) -> DataFrame:
        """Aggregate the preceding slices: at most one row per slice, as only its first key can occur in them."""
        per_slice = self.sliced.groupBy(_SLICE, _KEY).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = _preceding_rows_window([_KEY], [_SLICE])
        preceding = struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        has_preceding = count("*").over(window) > 0
        return per_slice.select(
            _SLICE, _KEY, when(has_preceding, preceding).alias("_carried")
        ).dropna()


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: the ``order`` and ``carry`` columns of the previous row, or null for a key's first row."""
    return (
        OrderedRows.by(rows, keys, order)
        .before(previous=max_aggregate(struct(*order, *carry)))
        .rows()
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_column: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = (
        OrderedRows.by(rows, keys, order).before(**{rank_column: total(lit(1))}).rows()
    )
    return counted.withColumn(rank_column, col(rank_column) + 1)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    *,
    forward: bool,
    inclusive: bool,
    **aggregates: Aggregate,
) -> DataFrame:
    """For each probe row, aggregate the earlier or later events with the same key.

    Both inputs are unioned into one timeline, which avoids joining each probe to all of its events.

    Args:
        forward: Aggregate later events instead of earlier ones.
        inclusive: Include events at exactly the probe's time.
        aggregates: Aggregates over the event columns, keyed by output column name.
    """

    def to_timeline(
        rows: DataFrame, time_column: str, first_on_tie: bool, payload: Column
    ) -> DataFrame:
        # The hash lets the range partitioner split rows that share a timestamp.
        tiebreakers = lit(0 if first_on_tie else 1).alias("_turn"), xxhash64(
            *rows.columns
        ).alias("_spread")
        return rows.select(
            *keys, col(time_column).alias("_time"), *tiebreakers, payload
        )

    values = struct(
        *(_to_column(agg.value).alias(name) for name, agg in aggregates.items())
    )
    timeline = to_timeline(
        probes, probe_time, not inclusive, struct("*").alias("_probe")
    ).unionByName(
        to_timeline(events, event_time, inclusive, values.alias("_event")),
        allowMissingColumns=True,
    )
    order = [desc("_time") if forward else asc("_time"), "_turn", "_spread"]
    event_aggregates = {
        name: replace(agg, value=col("_event")[name])
        for name, agg in aggregates.items()
    }
    aggregated = OrderedRows.by(timeline, keys, order).before(**event_aggregates).rows()
    return aggregated.where(col("_probe").isNotNull()).select("_probe.*", *aggregates)


def _preceding_rows_window(
    partition: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
