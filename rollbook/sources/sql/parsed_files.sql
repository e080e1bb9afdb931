-- The terms that the SQL twins are written in. DuckDB evaluates only those that a twin uses.
-- Landing, stored and republished files are parsed alike and told apart by `area`.
WITH
tokens AS (SELECT list_append(coalesce(list(token), []), '') AS spellings FROM null_tokens),
contract AS (
    SELECT list(raw_name ORDER BY ordinal) AS raw_names, list(canonical_name ORDER BY ordinal) AS canonical_names
    FROM column_map
),
records AS (
    SELECT *,
        record_no <> 0 AND NOT regexp_full_match(record_text, ' *') AS is_data,
        CASE WHEN record_no = 0 AND starts_with(record_text, chr(65279)) THEN record_text[2:]
            ELSE record_text END AS body
    FROM (
        SELECT 'landing' AS area, drop_id AS id, record_no, record_text FROM landing_records
        UNION ALL
        SELECT 'stored', file_id, record_no, record_text FROM stored_records
        UNION ALL
        SELECT 'republished', file_id, record_no, record_text FROM republished_records
    )
),
-- `fields` is null for a record that breaks the quoting rules.
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*|),)+') THEN [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE left(f, -1) END
            FOR f IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^",\r\n][^,\r\n]*|),')
        ] END AS fields
    FROM records
),
-- `cells` are the fields with the missing values as nulls.
data_rows AS (
    SELECT area, id, record_no, record_text, fields,
        [CASE WHEN NOT list_contains(spellings, f) THEN f END FOR f IN fields] AS cells
    FROM (SELECT *, (SELECT spellings FROM tokens) AS spellings FROM parsed WHERE is_data)
),
headers AS (
    SELECT area, id, fields AS names
    FROM parsed
    WHERE record_no = 0 AND NOT regexp_full_match(body, ' *') AND len(list_distinct(fields)) = len(fields)
),
contents AS (
    SELECT area, id, any_value(names) AS names, count(*) FILTER (is_data) AS row_count,
        bool_and(names IS NOT NULL AND (NOT is_data OR coalesce(len(fields) <= len(names), false))) AS sound
    FROM parsed LEFT JOIN headers USING (area, id)
    GROUP BY area, id
),
report_drops AS (SELECT * FROM landing_files WHERE contains(file_name, 'Regional Automated Application Data SFTP')),
-- `stamped` is the header with the year column, and `final_names` is that header renamed.
drops AS (
    SELECT *,
        CASE WHEN list_contains(names, 'school_year_4_digit') THEN names
            WHEN names IS NOT NULL THEN list_append(names, 'school_year_4_digit') END AS stamped,
        [coalesce(canonical_names[list_position(raw_names, n)], n) FOR n IN stamped] AS final_names,
        len(list_distinct(final_names)) < len(final_names) AS collides,
        sound AND NOT collides AND list_has_all(final_names, canonical_names) AS usable
    FROM (
        SELECT d.*, c.names, coalesce(c.row_count, 0) AS row_count, coalesce(c.sound, false) AS sound,
            (SELECT raw_names FROM contract) AS raw_names, (SELECT canonical_names FROM contract) AS canonical_names
        FROM report_drops d LEFT JOIN contents c ON c.area = 'landing' AND c.id = d.drop_id
    )
),
drop_rows AS (SELECT id AS drop_id, * EXCLUDE (area, id) FROM data_rows WHERE area = 'landing'),
newest_drops AS (
    SELECT * FROM drops WHERE folder = ''
    QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY modified_at DESC, drop_id DESC) = 1
),
-- The header and the rows of every usable drop, stamped with the year and renamed.
prepared AS (
    SELECT drop_id, true AS is_header, final_names AS cells FROM drops WHERE usable
    UNION ALL
    SELECT drop_id, false,
        [CASE WHEN stamped[i] = 'school_year_4_digit' THEN '2027' ELSE cells[i] END
            FOR i IN generate_series(1, len(stamped))]
    FROM drops JOIN drop_rows USING (drop_id) WHERE usable
),
contract_findings AS (
    SELECT drop_id, network_id, arrived_at, 'unexpected' AS side, ordinal::INT AS ordinal, column_name
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal FROM drops)
    WHERE NOT list_contains(raw_names, column_name)
    UNION ALL
    SELECT drop_id, network_id, arrived_at, 'missing', ordinal, canonical_name
    FROM drops JOIN column_map ON NOT list_contains(final_names, canonical_name)
),
files AS (
    SELECT f.*, c.names, coalesce(c.row_count, 0) AS row_count, coalesce(c.sound, false) AS sound,
        regexp_full_match(object_path, 'applications/raw_data_[0-9]{4}\.csv') AS is_current,
        starts_with(object_path, 'applications_historical') AND ends_with(object_path, '.csv') AS is_history,
        nullif(regexp_extract(object_path, '_([0-9]{4})\.csv$', 1), '') AS path_year
    FROM stored_files f LEFT JOIN contents c ON c.area = 'stored' AND c.id = f.file_id
),
file_rows AS (SELECT id AS file_id, * EXCLUDE (area, id) FROM data_rows WHERE area = 'stored'),
file_columns AS (SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1)::INT AS ordinal FROM files),
file_cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS field,
        unnest(cells) AS cell FROM file_rows
),
history AS (SELECT * FROM files WHERE is_history AND sound),
targets AS (
    SELECT network_id, file_id AS target_id, sound AS target_sound, names AS target
    FROM files WHERE object_path = 'applications/raw_data_2027.csv' AND names IS NOT NULL
),
requests AS (
    SELECT network_id, run_id, list(old_name ORDER BY old_name) AS old_names,
        list(new_name ORDER BY old_name) AS new_names
    FROM (SELECT network_id, run_id, old_name, arg_max(new_name, pair_no) AS new_name FROM rename_pairs GROUP BY ALL)
    GROUP BY ALL
),
-- Sound history files after their network's latest request, if any, unless a name then repeats.
renamed_history AS (
    SELECT * FROM (
        SELECT *, [coalesce(new_names[list_position(old_names, n)], n) FOR n IN names] AS renamed
        FROM history
        LEFT JOIN (FROM requests QUALIFY run_id = max(run_id) OVER (PARTITION BY network_id)) USING (network_id)
    )
    WHERE len(list_distinct(renamed)) = len(renamed)
),
ingesting_runs AS (
    SELECT * FROM job_runs
    WHERE warehouse_refresh OR (tracker_refresh AND NOT align_history)
        OR NOT (align_history OR generate_schema OR run_id IN (SELECT run_id FROM rename_pairs))
),
-- Per run, the first report to arrive while it waits.
answers AS (
    SELECT run_id, drop_id, arrived_at
    FROM job_runs JOIN report_drops USING (network_id)
    WHERE arrived_at > started_at AND arrived_at <= started_at + INTERVAL 1770 SECOND
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY arrived_at, drop_id DESC) = 1
),
-- Per run, the newest report to have arrived half a minute after the look that found the first.
picks AS (
    SELECT run_id, d.drop_id
    FROM job_runs JOIN answers a USING (run_id) JOIN report_drops d USING (network_id)
    WHERE d.arrived_at > started_at AND epoch_us(d.arrived_at) - epoch_us(started_at)
        <= (ceil((epoch_us(a.arrived_at) - epoch_us(started_at)) / 30e6) + 1) * 30e6
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY modified_at DESC, d.drop_id DESC) = 1
),
exports AS (
    SELECT *, row_number() OVER years AS export_no, lead(exported_at) OVER years AS next_exported_at
    FROM (SELECT DISTINCT network_id, school_year, exported_at FROM report_rows)
    WINDOW years AS (PARTITION BY network_id, school_year ORDER BY exported_at)
),
-- Report rows with the missing values as nulls, each delivered row once.
clean_rows AS (
    SELECT DISTINCT network_id, school_year, exported_at, row_no,
        CASE WHEN NOT list_contains(spellings,
            COLUMNS(* EXCLUDE (network_id, school_year, exported_at, row_no, spellings)))
            THEN COLUMNS(* EXCLUDE (network_id, school_year, exported_at, row_no, spellings)) END
    FROM (SELECT * EXCLUDE (received_at), (SELECT spellings FROM tokens) AS spellings FROM report_rows)
),
-- Per export and application, the row that counts.
listed AS (
    SELECT * FROM clean_rows WHERE application_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY network_id, school_year, exported_at, application_id)
)
