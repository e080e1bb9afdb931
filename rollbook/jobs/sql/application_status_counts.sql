SELECT network_id, school_year, school_applying_to, grade_applying_to, application_status,
    count(*) AS application_count, exported_at
FROM listed JOIN exports USING (network_id, school_year, exported_at)
WHERE next_exported_at IS NULL
GROUP BY ALL
