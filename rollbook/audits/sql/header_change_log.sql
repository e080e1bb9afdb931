WITH neighbours AS (
    SELECT drop_id, names, lag(drop_id) OVER series AS previous_drop_id, lag(names) OVER series AS earlier
    FROM drops WHERE names IS NOT NULL
    WINDOW series AS (PARTITION BY network_id, endpoint ORDER BY modified_at, drop_id)
),
compared AS (
    SELECT *, [n FOR n IN names IF list_contains(earlier, n)] AS shared_now,
        [n FOR n IN earlier IF list_contains(names, n)] AS shared_before,
        unnest(list_distinct(names || earlier)) AS column_name
    FROM neighbours WHERE names <> earlier
)
SELECT drop_id, previous_drop_id, column_name,
    CASE WHEN NOT list_contains(earlier, column_name) THEN 'added'
        WHEN NOT list_contains(names, column_name) THEN 'removed'
        WHEN list_position(shared_now, column_name) <> list_position(shared_before, column_name)
            THEN 'moved' END AS change,
    list_position(earlier, column_name) AS old_position, list_position(names, column_name) AS new_position
FROM compared WHERE change IS NOT NULL
