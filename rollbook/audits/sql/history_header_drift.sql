WITH compared AS (SELECT * FROM history JOIN targets USING (network_id))
SELECT h.file_id, network_id, 'missing' AS side, name AS column_name, ordinal, 0::BIGINT AS values_lost
FROM compared h JOIN file_columns c ON c.file_id = h.target_id
WHERE NOT list_contains(names, name)
UNION ALL
SELECT file_id, network_id, 'unexpected', name, ordinal::INT, count(cell)
FROM compared JOIN file_columns USING (file_id) LEFT JOIN file_cells USING (file_id, ordinal)
WHERE NOT list_contains(target, name)
GROUP BY ALL
