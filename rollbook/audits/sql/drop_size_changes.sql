SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < previous_row_count / 2 THEN 'shrunk'
    ELSE 'ok' END AS verdict
FROM (
    SELECT drop_id, network_id, row_count, lag(drop_id) OVER series AS previous_drop_id,
        lag(row_count) OVER series AS previous_row_count
    FROM drops
    WINDOW series AS (PARTITION BY network_id, endpoint ORDER BY modified_at, drop_id)
)
