SELECT run_id, network_id, outcome, CASE WHEN outcome <> 'bad_year' THEN drop_id END AS drop_id,
    CASE WHEN outcome = 'published' THEN row_count END AS rows_published,
    outcome = 'published' AND 1 = row_number() OVER (
        PARTITION BY network_id, school_year, outcome ORDER BY started_at DESC, run_id DESC) AS stands
FROM (
    SELECT r.*, drop_id, row_count,
        CASE WHEN regexp_full_match(school_year, '[0-9]{4}') IS NOT TRUE THEN 'bad_year'
            WHEN drop_id IS NULL THEN 'timed_out'
            WHEN NOT sound THEN 'broken'
            WHEN NOT usable THEN 'bad_columns'
            ELSE 'published' END AS outcome
    FROM ingesting_runs r LEFT JOIN picks USING (run_id) LEFT JOIN drops USING (drop_id)
)
