SELECT drop_id, network_id,
    CASE WHEN folder IN ('', 'archive') AND modified_at < TIMESTAMP '2027-01-01' - INTERVAL 60 DAY THEN 'expired'
        WHEN folder = '' THEN 'archived' WHEN folder = 'archive' THEN 'kept' ELSE 'untouched' END AS action,
    CASE action WHEN 'expired' THEN NULL WHEN 'untouched' THEN folder ELSE 'archive' END AS new_folder
FROM landing_files
