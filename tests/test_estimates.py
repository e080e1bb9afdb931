"""Approximate aggregates stay within their stated error bounds."""

import random
from collections import defaultdict
from datetime import timedelta

import rollbook
from tests.support.tables import REPORT_COLUMNS, day


def test_approx_cardinality_is_within_five_percent(spark, tables, tmp_path):
    rows = [
        {
            "application_id": str(i),
            "portal_student_id": str(i % 700),
            "application_status": ["a", "A", "a ", "NA", "", None][i % 6],
        }
        for i in range(30_000)
    ]
    tables.export(day(1), *rows)
    tables.export(day(1), *rows[:10])
    tables.export(day(1), {"notes": "None"}, year="2025")
    values = {(year, name): [] for year in ("2025", "2026") for name in REPORT_COLUMNS}
    for row in [*rows, *rows[:10]]:
        for name, value in row.items():
            if value not in (None, "", "NA"):
                values["2026", name].append(value)

    result = rollbook.approx_column_cardinality(spark, tables.write(tmp_path))
    estimates = {(row.school_year, row.column_name): row for row in result.collect()}
    assert estimates.keys() == values.keys()
    for key, non_null in values.items():
        assert estimates[key].filled_count == len(non_null)
        assert abs(estimates[key].approx_distinct - len(set(non_null))) <= 0.05 * len(
            set(non_null)
        )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, tables, tmp_path):
    rng = random.Random(4)
    starts = [
        (rng.choice([1, 1, 2, 3]), day(rng.uniform(-20, 25))) for _ in range(1500)
    ] + [(4, day(45))]
    arrivals = [
        (network, start + timedelta(seconds=rng.expovariate(1 / 900)))
        for network, start in starts[:150]
    ]
    for network, start in starts:
        tables.run(start, network=network)
    tables.run(day(99), flags=["align"])
    for network, arrived in arrivals:
        tables.drop(network=network, arrived=arrived)

    delays_by_month = defaultdict(list)
    for network, start in starts:
        offsets = [
            (arrived - start).total_seconds()
            for drop_network, arrived in arrivals
            if drop_network == network
        ]
        delays_by_month[f"{start:%Y-%m}"].append(
            min((offset for offset in offsets if 0 < offset <= 86_400), default=None)
        )

    monthly_stats = {
        row.run_month: row
        for row in rollbook.approx_delivery_delay(
            spark, tables.write(tmp_path)
        ).collect()
    }
    assert monthly_stats.keys() == delays_by_month.keys()
    for month, row in monthly_stats.items():
        delays = [delay for delay in delays_by_month[month] if delay is not None]
        late_count = sum(delay > 1770 for delay in delays)
        assert (row.run_count, row.answered_count, row.late_count) == (
            len(delays_by_month[month]),
            len(delays),
            late_count,
        )
        for quantile, estimate in {
            0.5: row.p50_seconds,
            0.9: row.p90_seconds,
            0.99: row.p99_seconds,
        }.items():
            assert estimate in (delays or [None])
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
