SELECT drop_id, network_id, 0::BIGINT AS record_no, 'bad_header' AS reason, NULL::INT AS field_count,
    NULL::INT AS header_count, record_text
FROM drops LEFT JOIN (FROM landing_records WHERE record_no = 0) USING (drop_id)
WHERE names IS NULL
UNION ALL
SELECT drop_id, network_id, record_no, CASE WHEN fields IS NULL THEN 'bad_quoting' ELSE 'too_many_fields' END,
    len(fields)::INT, len(names)::INT, record_text
FROM drops JOIN drop_rows USING (drop_id)
WHERE names IS NOT NULL AND (fields IS NULL OR len(fields) > len(names))
