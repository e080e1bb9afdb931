SELECT network_id, side, column_name, first(drop_id ORDER BY arrived_at, drop_id) AS first_drop_id,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*) AS drop_count
FROM contract_findings GROUP BY ALL
