WITH moving AS (
    SELECT network_id, 'applications_historical/raw_data_2026.csv' AS object_path, file_id, target AS names, row_count
    FROM files JOIN targets USING (network_id)
    WHERE files.object_path = 'applications/raw_data_2026.csv' AND sound
        AND list_contains(target, 'school_year_4_digit')
),
afterwards AS (
    SELECT *, true AS moved FROM moving
    UNION ALL
    SELECT network_id, object_path, file_id, names, row_count, false
    FROM files ANTI JOIN moving USING (network_id, object_path)
    WHERE file_id NOT IN (SELECT file_id FROM moving)
)
SELECT network_id, object_path, file_id AS source_file_id, moved,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN names
    ], ',') AS header_text,
    row_count
FROM afterwards
