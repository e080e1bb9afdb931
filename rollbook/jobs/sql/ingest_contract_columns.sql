SELECT network_id, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN [cells[list_position(final_names, n)] FOR n IN canonical_names]
    ], ',') AS record_text
FROM newest_drops JOIN prepared USING (drop_id)
WHERE row_count > 0
