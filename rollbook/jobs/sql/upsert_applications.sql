SELECT network_id, school_year, application_id, application_status, school_applying_to, grade_applying_to,
    last_update_date, min(exported_at) OVER application AS first_exported_at, exported_at AS last_exported_at,
    count(*) OVER application AS export_count, next_exported_at IS NOT NULL AS is_deleted
FROM listed JOIN exports USING (network_id, school_year, exported_at)
WINDOW application AS (PARTITION BY network_id, school_year, application_id)
QUALIFY exported_at = max(exported_at) OVER application
