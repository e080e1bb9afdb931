WITH counted AS (
    SELECT *, (SELECT count(DISTINCT old_name) FROM rename_pairs p WHERE p.run_id = r.run_id)::INT AS rename_count
    FROM job_runs r
)
SELECT run_id, network_id,
    CASE WHEN warehouse_refresh THEN 'ingest_warehouse_refresh' WHEN align_history THEN 'align_history'
        WHEN tracker_refresh THEN 'ingest_tracker_refresh' WHEN generate_schema THEN 'generate_schema'
        WHEN rename_count > 0 THEN 'rename_history' ELSE 'ingest' END AS job,
    rename_count,
    job = 'rename_history' OR coalesce(regexp_full_match(school_year, '[0-9]{4}'), false) AS accepted
FROM counted
