WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (row_no), application_id AS id FROM listed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (network_id, school_year, exported_at, id))))
),
earlier AS (
    SELECT network_id, school_year, next_exported_at AS exported_at, id, column_name, value AS was, true AS in_earlier
    FROM cells JOIN exports USING (network_id, school_year, exported_at) WHERE next_exported_at IS NOT NULL
),
later AS (
    SELECT network_id, school_year, exported_at, id, column_name, value AS becomes, true AS in_later
    FROM cells JOIN exports USING (network_id, school_year, exported_at) WHERE export_no > 1
)
SELECT network_id, school_year, exported_at, id AS application_id, column_name,
    CASE WHEN in_earlier IS NULL THEN 'added' WHEN in_later IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN in_later THEN was END AS old_value, CASE WHEN in_earlier THEN becomes END AS new_value
FROM earlier FULL JOIN later USING (network_id, school_year, exported_at, id, column_name)
WHERE was IS DISTINCT FROM becomes AND (change = 'changed' OR column_name = 'application_id')
