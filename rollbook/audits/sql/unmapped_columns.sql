WITH unknown AS (
    SELECT * FROM (
        SELECT drop_id, row_count, raw_names || canonical_names AS known, unnest(names) AS column_name,
            generate_subscripts(names, 1) AS ordinal
        FROM newest_drops WHERE sound
    )
    WHERE NOT list_contains(known, column_name)
),
used AS (
    SELECT drop_id, column_name, row_count, count(cells[ordinal]) AS filled,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM unknown LEFT JOIN drop_rows USING (drop_id) GROUP BY ALL
),
folded_names AS (
    SELECT translate(unnest([raw_name, canonical_name]), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM column_map
)
SELECT column_name, count(*) AS network_count, sum(row_count)::BIGINT AS row_count, sum(filled)::BIGINT AS filled_count,
    regexp_full_match(column_name, '[A-Za-z_][A-Za-z0-9_]*') AS plain_name,
    length(column_name) > (SELECT max(length(canonical_name)) FROM column_map) AS too_long,
    folded IN (FROM folded_names) AS case_clash
FROM used GROUP BY column_name, folded
