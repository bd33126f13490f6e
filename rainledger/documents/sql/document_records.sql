WITH documents AS (
    SELECT document_id, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM weather_documents
), listed AS (
    SELECT document_id, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS elements FROM documents
)
SELECT * FROM (
    SELECT document_id, generate_subscripts(elements, 1)::INTEGER AS record_no, unnest(elements) AS node FROM listed
)
WHERE json_type(node) = 'OBJECT'
