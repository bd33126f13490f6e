SELECT path, (SELECT count(*) FROM {{document_records}}) AS records,
       count(DISTINCT (document_id, record_no)) AS present,
       count(DISTINCT (document_id, record_no)) FILTER (kind <> 'null') AS non_null,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), '') AS kinds
FROM {{flatten_documents}}
GROUP BY path
