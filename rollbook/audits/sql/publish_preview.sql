WITH pairs AS (
    SELECT network_id, drop_id, target_id, target, final_names[:len(names)] AS renamed
    FROM newest_drops JOIN targets USING (network_id)
    WHERE sound AND target_sound AND len(list_distinct(renamed)) = len(renamed)
        AND list_contains(renamed, 'Application_ID') AND list_contains(target, 'Application_ID')
),
compared AS (
    SELECT *, [n FOR n IN target IF list_contains(renamed, n) AND n <> 'school_year_4_digit'] AS shared FROM pairs
),
published AS (
    SELECT network_id, cells[list_position(target, 'Application_ID')] AS application_id,
        arg_max([cells[list_position(target, n)] FOR n IN shared], record_no) AS was
    FROM compared JOIN file_rows ON file_id = target_id GROUP BY ALL
),
delivered AS (
    SELECT network_id, cells[list_position(renamed, 'Application_ID')] AS application_id,
        arg_max([cells[list_position(renamed, n)] FOR n IN shared], record_no) AS becomes
    FROM compared JOIN drop_rows USING (drop_id) GROUP BY ALL
)
SELECT network_id, application_id,
    CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN len(list_filter(was, lambda v, i: v IS DISTINCT FROM becomes[i]))::INT END
        AS changed_columns
FROM published FULL JOIN delivered USING (network_id, application_id)
WHERE application_id IS NOT NULL AND changed_columns IS DISTINCT FROM 0
