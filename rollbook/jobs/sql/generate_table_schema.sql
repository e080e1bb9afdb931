SELECT network_id, generate_subscripts(target, 1)::INT AS ordinal, unnest(target) AS name,
    'NULLABLE' AS mode, 'STRING' AS type, '' AS description, '[]' AS fields
FROM targets
