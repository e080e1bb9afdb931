SELECT drop_id, f.network_id, first(run_id ORDER BY started_at, run_id) AS archived_run_id,
    first(run_id ORDER BY started_at, run_id) FILTER (modified_at < started_at - INTERVAL 60 DAY) AS expired_run_id,
    CASE WHEN expired_run_id IS NOT NULL THEN 'expired' WHEN archived_run_id IS NOT NULL THEN 'archived'
        ELSE 'landing' END AS state
FROM landing_files f LEFT JOIN ingesting_runs r ON r.network_id = f.network_id AND f.arrived_at <= r.started_at
GROUP BY drop_id, f.network_id
