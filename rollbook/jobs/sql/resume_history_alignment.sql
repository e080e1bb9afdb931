WITH judged AS (
    SELECT *,
        CASE WHEN NOT coalesce(list_contains(target, 'school_year_4_digit'), false) THEN 'no_target'
            WHEN NOT sound THEN 'broken' WHEN names = target THEN 'already_aligned' ELSE 'rewritten' END AS action,
        action IN ('already_aligned', 'rewritten') AS counted
    FROM files LEFT JOIN targets USING (network_id) WHERE is_history
)
SELECT file_id, network_id, action,
    CASE WHEN counted THEN len([n FOR n IN target IF NOT list_contains(names, n)])::INT END AS added_count,
    CASE WHEN counted THEN len([n FOR n IN names IF NOT list_contains(target, n)])::INT END AS removed_count,
    CASE WHEN counted THEN row_count END AS row_count
FROM judged
