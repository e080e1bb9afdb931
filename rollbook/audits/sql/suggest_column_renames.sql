WITH value_sets AS (
    SELECT file_id, name, list(DISTINCT cell) AS held
    FROM file_columns JOIN file_cells USING (file_id, ordinal)
    WHERE cell IS NOT NULL GROUP BY file_id, name HAVING count(DISTINCT cell) >= 3
)
SELECT h.file_id, o.name AS old_name, n.name AS new_name,
    len(list_intersect(o.held, n.held)) / len(list_distinct(o.held || n.held)) AS similarity
FROM history h JOIN targets USING (network_id)
JOIN value_sets o ON o.file_id = h.file_id AND NOT list_contains(target, o.name)
JOIN value_sets n ON n.file_id = target_id AND NOT list_contains(names, n.name)
WHERE target_sound AND similarity >= 0.5
