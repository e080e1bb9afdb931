SELECT network_id,
    count(*) FILTER (is_history) AS history_files,
    count(*) FILTER (starts_with(object_path, 'applications_historical') AND NOT is_history) AS ignored_files,
    count(*) FILTER (is_history AND NOT sound) AS broken_files,
    count(*) FILTER (is_history AND sound AND row_count = 0) AS empty_files,
    coalesce(sum(row_count) FILTER (is_history AND sound), 0)::BIGINT AS row_count
FROM files GROUP BY network_id
