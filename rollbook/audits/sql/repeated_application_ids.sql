WITH variants AS (SELECT * EXCLUDE (row_no), count(*) AS copies FROM clean_rows GROUP BY ALL),
ids AS (
    SELECT network_id, school_year, exported_at, application_id, sum(copies) AS held, count(*) AS states
    FROM variants GROUP BY ALL
)
SELECT network_id, school_year, exported_at, sum(held)::BIGINT AS row_count,
    coalesce(sum(held) FILTER (application_id IS NULL), 0)::BIGINT AS missing_id_rows,
    count(application_id) AS distinct_ids, count(application_id) FILTER (held > 1) AS repeated_ids,
    count(application_id) FILTER (states > 1) AS conflicting_ids
FROM ids GROUP BY ALL
