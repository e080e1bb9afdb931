SELECT run_id, r.network_id,
    CASE WHEN warehouse_refresh THEN 'ingest_warehouse_refresh' WHEN tracker_refresh THEN 'ingest_tracker_refresh'
        ELSE 'ingest' END AS job,
    drop_id,
    CASE WHEN NOT regexp_full_match(coalesce(school_year, ''), '[0-9]{4}') THEN 'bad_year'
        WHEN drop_id IS NULL THEN 'timed_out' WHEN NOT sound THEN 'broken' WHEN collides THEN 'name_collision'
        WHEN NOT usable THEN 'missing_columns' END AS reason,
    concat(
        format('Run {} ({}) of network {} failed: {}', run_id, job, r.network_id, reason),
        CASE WHEN reason = 'missing_columns'
            THEN ': ' || array_to_string([n FOR n IN canonical_names IF NOT list_contains(final_names, n)], ', ') END
    ) AS message
FROM ingesting_runs r LEFT JOIN answers USING (run_id) LEFT JOIN drops USING (drop_id)
WHERE reason IS NOT NULL
