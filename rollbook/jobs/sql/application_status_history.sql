WITH islands AS (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY network_id, school_year, application_id, application_status ORDER BY export_no
    ) AS island
    FROM listed JOIN exports USING (network_id, school_year, exported_at)
)
SELECT network_id, school_year, application_id, application_status, min(exported_at) AS valid_from,
    arg_max_null(next_exported_at, exported_at) AS valid_to
FROM islands
GROUP BY network_id, school_year, application_id, application_status, island
