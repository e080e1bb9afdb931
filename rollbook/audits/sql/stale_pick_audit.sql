SELECT run_id, r.network_id, count(drop_id) AS leftover_count,
    first(drop_id ORDER BY modified_at DESC, drop_id DESC) AS stale_drop_id,
    floor((epoch_us(started_at) - epoch_us(max(modified_at))) / 1000000)::BIGINT AS age_seconds
FROM ingesting_runs r LEFT JOIN report_drops d ON d.network_id = r.network_id AND d.arrived_at <= r.started_at
GROUP BY run_id, r.network_id, started_at
