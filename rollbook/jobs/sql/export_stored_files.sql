SELECT network_id, object_path, row_count, 'ok' AS verdict FROM files WHERE sound AND (is_current OR is_history)
