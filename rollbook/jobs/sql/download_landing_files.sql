WITH ready AS (
    SELECT network_id FROM landing_files GROUP BY network_id
    HAVING count(*) FILTER (folder = '') + count(DISTINCT split_part(folder, '/', 1)) FILTER (folder <> '') >= 2
)
SELECT drop_id, network_id, file_name, modified_at, coalesce(sum(strlen(record_text) + 1), 0)::BIGINT AS size_bytes
FROM landing_files JOIN ready USING (network_id) LEFT JOIN landing_records USING (drop_id)
WHERE folder = ''
GROUP BY ALL
