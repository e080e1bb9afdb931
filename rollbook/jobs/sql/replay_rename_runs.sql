WITH RECURSIVE backlog AS (SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY run_id) AS step FROM requests),
states AS (
    SELECT file_id, network_id, 0::BIGINT AS step, NULL::BIGINT AS run_id, names FROM history
    UNION ALL
    SELECT file_id, network_id, step, run_id, CASE WHEN len(list_distinct(tried)) = len(tried) THEN tried ELSE names END
    FROM (
        SELECT s.file_id, s.network_id, b.step, b.run_id, s.names,
            [coalesce(new_names[list_position(old_names, n)], n) FOR n IN s.names] AS tried
        FROM states s JOIN backlog b ON b.network_id = s.network_id AND b.step = s.step + 1
    )
),
traced AS (
    SELECT *, name <> lag(name) OVER (PARTITION BY file_id, ordinal ORDER BY step) AS changed
    FROM (SELECT file_id, step, run_id, unnest(names) AS name,
        generate_subscripts(names, 1)::INT AS ordinal FROM states)
)
SELECT file_id, ordinal, arg_min(name, step) AS original_name, arg_max(name, step) AS final_name,
    (count(*) FILTER (changed))::INT AS times_renamed, max(run_id) FILTER (changed) AS last_run_id
FROM traced GROUP BY file_id, ordinal HAVING bool_or(changed)
