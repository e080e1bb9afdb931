WITH later_store AS (
    SELECT *, nullif(regexp_extract(object_path, '_([0-9]{4})\.csv$', 1), '') AS path_year,
        regexp_full_match(object_path, 'applications/raw_data_[0-9]{4}\.csv') AS is_current
    FROM (
        SELECT 'stored' AS area, file_id AS id, * FROM stored_files
        UNION ALL
        SELECT 'republished', file_id, * FROM republished_files
    ) JOIN contents USING (area, id)
    WHERE sound
    QUALIFY row_number() OVER (PARTITION BY network_id, object_path ORDER BY area = 'stored', id DESC) = 1
),
years AS (
    SELECT * FROM later_store
    QUALIFY is_current OR starts_with(object_path, 'applications_historical') AND ends_with(object_path, '.csv')
        AND NOT bool_or(is_current) OVER (PARTITION BY network_id, path_year)
),
schemas AS (
    SELECT network_id, names AS target FROM later_store
    WHERE object_path = 'applications/raw_data_2027.csv' AND list_contains(names, 'school_year_4_digit')
),
aligned AS (
    SELECT network_id, object_path, path_year, target, [cells[list_position(names, n)] FOR n IN target] AS kept
    FROM years JOIN schemas USING (network_id) JOIN data_rows USING (area, id)
)
SELECT network_id, object_path, path_year,
    kept[list_position(target, 'school_year_4_digit')] AS school_year_4_digit,
    kept[list_position(target, 'Application_ID')] AS application_id,
    kept[list_position(target, 'Application_Status')] AS application_status,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN kept
    ], ',') AS record_text
FROM aligned
