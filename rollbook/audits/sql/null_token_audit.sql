SELECT column_name, token, count(*) AS value_count, count(DISTINCT drop_id) AS drop_count,
    count(DISTINCT network_id) AS network_count
FROM (
    SELECT drop_id, network_id, unnest(names) AS column_name, unnest(fields) AS token, unnest(cells) AS cell
    FROM drops JOIN drop_rows USING (drop_id) WHERE sound
)
WHERE token <> '' AND cell IS NULL
GROUP BY ALL
