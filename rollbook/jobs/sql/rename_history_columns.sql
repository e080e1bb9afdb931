WITH chosen AS (SELECT * FROM renamed_history WHERE run_id IS NOT NULL),
rewritten AS (
    SELECT file_id, true AS is_header, renamed AS cells FROM chosen
    UNION ALL
    SELECT file_id, false, list_resize(cells, len(names)) FROM chosen JOIN file_rows USING (file_id)
)
SELECT file_id, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN cells
    ], ',') AS record_text
FROM rewritten
