WITH presence AS (
    SELECT path_year, name, count(*) AS file_count, sum(row_count)::BIGINT AS row_count
    FROM history JOIN file_columns USING (file_id) GROUP BY ALL
),
usage AS (
    SELECT path_year, name, count(cell) AS filled_count, count(DISTINCT cell) AS distinct_count,
        max(length(cell))::INT AS max_length
    FROM history JOIN file_columns USING (file_id) LEFT JOIN file_cells USING (file_id, ordinal) GROUP BY ALL
)
SELECT path_year, name AS column_name, file_count, row_count, filled_count,
    filled_count / nullif(row_count, 0) AS fill_rate, distinct_count, max_length
FROM presence JOIN usage USING (path_year, name)
