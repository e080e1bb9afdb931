WITH RECURSIVE mentions AS (
    SELECT DISTINCT network_id, school_year, application_id, portal_student_id, sis_student_id,
        dense_rank() OVER (ORDER BY network_id, school_year, application_id) AS node
    FROM clean_rows WHERE application_id IS NOT NULL
),
applications AS (SELECT DISTINCT node, network_id, school_year, application_id FROM mentions),
links AS (
    SELECT a.node, b.node AS other FROM mentions a JOIN mentions b USING (network_id, portal_student_id)
    UNION
    SELECT a.node, b.node FROM mentions a JOIN mentions b USING (network_id, sis_student_id)
),
reach AS (
    SELECT node, node AS other FROM applications
    UNION
    SELECT r.node, l.other FROM reach r JOIN links l ON l.node = r.other
)
SELECT a.network_id, a.school_year, a.application_id, f.school_year AS first_school_year,
    f.application_id AS first_application_id, group_size
FROM applications a
JOIN (SELECT node, min(other) AS least_node, count(*) AS group_size FROM reach GROUP BY node) g USING (node)
JOIN applications f ON f.node = g.least_node
