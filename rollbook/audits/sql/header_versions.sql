SELECT
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN names
    ], ',') AS header_text,
    len(names)::INT AS column_count, count(*) AS drop_count, count(DISTINCT network_id) AS network_count,
    min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM drops WHERE names IS NOT NULL
GROUP BY names
