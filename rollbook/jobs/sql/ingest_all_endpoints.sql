WITH sources AS (
    SELECT * FROM drops WHERE folder = ''
    QUALIFY row_number() OVER (PARTITION BY network_id, endpoint ORDER BY modified_at DESC, drop_id DESC) = 1
),
strung AS (
    SELECT network_id, raw_names, canonical_names,
        list_append(flatten(list(names ORDER BY endpoint NULLS FIRST)), 'school_year_4_digit') AS seen
    FROM sources GROUP BY ALL HAVING bool_and(sound)
),
combined AS (
    SELECT *, list_filter(seen, lambda n, i: list_position(seen, n) = i) AS all_names,
        [coalesce(canonical_names[list_position(raw_names, n)], n) FOR n IN all_names] AS header
    FROM strung
),
accepted AS (
    SELECT * FROM combined WHERE len(list_distinct(header)) = len(header) AND list_has_all(header, canonical_names)
),
published AS (
    SELECT network_id, true AS is_header, header AS cells FROM accepted
    UNION ALL
    SELECT network_id, false,
        [CASE WHEN n = 'school_year_4_digit' THEN '2027' ELSE cells[list_position(names, n)] END FOR n IN all_names]
    FROM accepted JOIN sources USING (network_id) JOIN drop_rows USING (drop_id)
)
SELECT network_id, is_header,
    array_to_string([
        CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE coalesce(c, '') END
        FOR c IN cells
    ], ',') AS record_text
FROM published
