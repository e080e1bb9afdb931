WITH chosen AS (
    SELECT * FROM drops
    WHERE folder = 'archive' AND modified_at <= TIMESTAMP '2026-12-01' AND usable AND row_count > 0
    QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY modified_at DESC, drop_id DESC) = 1
)
SELECT network_id, drop_id, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN cells
    ], ',') AS record_text
FROM chosen JOIN prepared USING (drop_id)
