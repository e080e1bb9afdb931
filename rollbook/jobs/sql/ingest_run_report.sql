SELECT network_id, drop_id,
    CASE WHEN drop_id IS NULL THEN 'no_file' WHEN NOT sound THEN 'broken' WHEN row_count = 0 THEN 'empty'
        WHEN collides THEN 'name_collision' WHEN NOT usable THEN 'missing_columns' ELSE 'published' END AS status,
    CASE WHEN sound THEN row_count END AS rows_read,
    CASE WHEN sound
        THEN len([n FOR n IN canonical_names IF NOT list_contains(final_names, n)])::INT END AS missing_count,
    CASE WHEN sound THEN len([n FOR n IN names IF NOT list_contains(raw_names, n)])::INT END AS unexpected_count
FROM (SELECT DISTINCT network_id FROM landing_files) LEFT JOIN newest_drops USING (network_id)
