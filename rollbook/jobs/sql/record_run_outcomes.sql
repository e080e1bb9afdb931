WITH routed AS (
    SELECT *, CASE WHEN run_id IN (SELECT run_id FROM ingesting_runs) THEN 'ingest' WHEN align_history THEN 'align'
        WHEN generate_schema THEN 'schema' ELSE 'rename' END AS job
    FROM job_runs
),
findings AS (
    SELECT run_id,
        bool_or(is_current AND path_year = school_year AND names IS NOT NULL
            AND (job = 'schema' OR list_contains(names, 'school_year_4_digit'))) AS has_target,
        bool_or(is_history AND (NOT sound OR job = 'rename' AND len(names) >
            len(list_distinct([coalesce(new_names[list_position(old_names, n)], n) FOR n IN names])))) AS refuses
    FROM routed JOIN files USING (network_id) LEFT JOIN requests USING (run_id)
    WHERE job <> 'ingest'
    GROUP BY run_id
)
SELECT run_id, r.network_id, job,
    CASE WHEN job <> 'rename' AND regexp_full_match(school_year, '[0-9]{4}') IS NOT TRUE THEN 'bad_year'
        WHEN job = 'ingest' AND drop_id IS NULL THEN 'timed_out'
        WHEN job = 'ingest' AND NOT usable THEN 'bad_report'
        WHEN job IN ('align', 'schema') AND has_target IS NOT TRUE THEN 'no_target'
        WHEN job IN ('align', 'rename') AND refuses THEN 'files_refused'
        ELSE 'succeeded' END AS outcome
FROM routed r LEFT JOIN findings USING (run_id) LEFT JOIN picks USING (run_id) LEFT JOIN drops USING (drop_id)
