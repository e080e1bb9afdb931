SELECT network_id, 'applications/raw_data_2027.csv' AS object_path, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN cells
    ], ',') AS record_text
FROM newest_drops JOIN prepared USING (drop_id)
UNION ALL
SELECT network_id, object_path, record_no = 0, record_text
FROM files JOIN stored_records USING (file_id)
WHERE is_current AND NOT (path_year = '2027' AND network_id IN (SELECT network_id FROM newest_drops WHERE usable))
