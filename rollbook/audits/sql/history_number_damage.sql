SELECT file_id, name AS column_name,
    count(*) FILTER (regexp_full_match(field, '[0-9]+\.0|[0-9](\.[0-9]+)?e\+[0-9]+')) AS damaged_count,
    count(*) FILTER (
        regexp_full_match(field, '[0-9]+') AND (length(field) > 15 OR (length(field) > 1 AND starts_with(field, '0')))
    ) AS at_risk_count,
    row_count
FROM history JOIN file_columns USING (file_id) JOIN file_cells USING (file_id, ordinal)
GROUP BY file_id, name, row_count
HAVING damaged_count + at_risk_count > 0
