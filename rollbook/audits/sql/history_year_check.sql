WITH stamps AS (
    SELECT file_id, network_id, path_year, cells[list_position(names, 'school_year_4_digit')] AS stamped_year,
        CASE WHEN NOT list_contains(names, 'school_year_4_digit') THEN 'no_column'
            WHEN stamped_year IS NULL THEN 'no_value' WHEN path_year IS NULL THEN 'no_path_year'
            WHEN stamped_year = path_year THEN 'ok' ELSE 'mismatch' END AS verdict
    FROM history JOIN file_rows USING (file_id)
)
SELECT file_id, network_id, path_year, stamped_year, count(*) AS row_count, verdict FROM stamps GROUP BY ALL
