WITH filled AS (
    SELECT document_id, record_no, count(DISTINCT path) AS paths, string_agg(DISTINCT path, ',' ORDER BY path) AS listed
    FROM {{flatten_documents}}
    WHERE kind <> 'null'
    GROUP BY document_id, record_no
)
SELECT document_id, record_no, saved_at AS _loaded_at, 'meteo' AS _source,
       coalesce(paths, 0)::INTEGER AS filled, coalesce(listed, '') AS filled_paths
FROM {{document_records}}
JOIN weather_documents USING (document_id)
LEFT JOIN filled USING (document_id, record_no)
