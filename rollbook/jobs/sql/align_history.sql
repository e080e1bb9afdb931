WITH chosen AS (
    SELECT * FROM history JOIN targets USING (network_id) WHERE list_contains(target, 'school_year_4_digit')
),
rewritten AS (
    SELECT file_id, true AS is_header, target AS cells FROM chosen
    UNION ALL
    SELECT file_id, false, [cells[list_position(names, n)] FOR n IN target] FROM chosen JOIN file_rows USING (file_id)
)
SELECT file_id, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN cells
    ], ',') AS record_text
FROM rewritten
