WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY network_id) AS network_files,
        row_number() OVER (PARTITION BY network_id ORDER BY path_year DESC NULLS LAST, object_path, file_id) AS turn
    FROM files WHERE (is_current OR is_history) AND names IS NOT NULL
)
SELECT network_id, name, (row_number() OVER (PARTITION BY network_id ORDER BY min([turn, c.ordinal])))::INT AS ordinal,
    count(*) AS file_count, min(path_year) AS first_year, max(path_year) AS last_year,
    count(*) = network_files AS in_all_files
FROM taken JOIN file_columns c USING (file_id)
GROUP BY network_id, name, network_files
