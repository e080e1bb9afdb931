SELECT run_id, r.network_id, CASE WHEN warehouse_refresh THEN 'warehouse' ELSE 'tracker' END AS target, drop_id,
    coalesce(regexp_full_match(school_year, '[0-9]{4}') AND usable, false) AS refresh_requested,
    CASE WHEN refresh_requested THEN row_count END AS rows_published
FROM job_runs r LEFT JOIN answers USING (run_id) LEFT JOIN drops USING (drop_id)
WHERE warehouse_refresh OR (tracker_refresh AND NOT align_history)
