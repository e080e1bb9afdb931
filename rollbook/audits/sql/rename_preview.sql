WITH tried AS (
    SELECT network_id, run_id, names, [coalesce(new_names[list_position(old_names, n)], n) FOR n IN names] AS renamed,
        unnest(old_names) AS old_name, unnest(new_names) AS new_name
    FROM requests LEFT JOIN (FROM files WHERE is_history AND names IS NOT NULL) USING (network_id)
),
judged AS (
    SELECT *, list_contains(names, old_name) AS present,
        len([n FOR n IN renamed IF n = new_name]) > 1 AS repeated FROM tried
)
SELECT network_id, run_id, old_name, new_name, count(*) FILTER (NOT present) AS absent_files,
    count(*) FILTER (present AND repeated) AS collision_files,
    count(*) FILTER (present AND NOT repeated) AS renamed_files
FROM judged GROUP BY ALL
