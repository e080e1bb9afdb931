SELECT run_id, network_id, CASE WHEN drop_id IS NULL THEN 'timed_out' ELSE 'delivered' END AS status, drop_id,
    arrived_at,
    coalesce(ceil((epoch_us(arrived_at) - epoch_us(started_at)) / 30000000) + 1, 60)::INT AS attempts
FROM ingesting_runs LEFT JOIN answers USING (run_id)
