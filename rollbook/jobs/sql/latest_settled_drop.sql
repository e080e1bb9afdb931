WITH candidates AS (
    SELECT *, modified_at <= TIMESTAMP '2027-01-01' - INTERVAL 30 SECOND AS settled FROM report_drops WHERE folder = ''
),
latest AS (
    SELECT * FROM candidates WHERE settled
    QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY modified_at DESC, drop_id DESC) = 1
)
SELECT network_id, drop_id, file_name, modified_at,
    (SELECT count(*) FROM candidates c WHERE c.network_id = n.network_id AND c.settled) AS settled_count,
    (SELECT count(*) FROM candidates c WHERE c.network_id = n.network_id AND NOT c.settled) AS unsettled_count
FROM (SELECT DISTINCT network_id FROM landing_files) n LEFT JOIN latest USING (network_id)
