WITH RECURSIVE nodes AS (
    SELECT document_id, record_no, []::VARCHAR[] AS names, node FROM {{document_records}}
    UNION ALL
    SELECT document_id, record_no, list_append(names, siblings[place]), child
    FROM (
        SELECT *, json_keys(node) AS siblings, generate_subscripts(json_keys(node), 1) AS place,
               unnest(json_extract(node, '$.*')) AS child
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
    WHERE NOT list_contains(siblings[place + 1:], siblings[place])
)
SELECT document_id, record_no, array_to_string(names, '.') AS path,
       CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN kind IN ('string', 'boolean') THEN json_extract_string(node, '$') END AS text_value,
       CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN kind = 'array' THEN json_array_length(node)::INTEGER END AS array_length
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
