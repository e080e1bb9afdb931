WITH positions AS (
    SELECT file_id, unnest(generate_series(1, greatest(len(names), len(target)))) AS ordinal,
        unnest(target) AS expected_name, unnest(names) AS found_name
    FROM history JOIN targets USING (network_id)
)
SELECT file_id, ordinal::INT AS ordinal, expected_name, found_name, count(*) FILTER (field <> '') AS misread_values
FROM positions LEFT JOIN file_cells USING (file_id, ordinal)
WHERE expected_name IS DISTINCT FROM found_name
GROUP BY ALL
