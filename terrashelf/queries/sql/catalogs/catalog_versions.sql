-- Every published version. The document is null if the body is unreadable.
SELECT write_id, catalog_key, written_at, if(try(json_type(body)) = 'OBJECT', body, NULL) AS document,
       json_extract(document, '$.links[*]') AS links,
       row_number() OVER (PARTITION BY catalog_key ORDER BY written_at DESC, write_id DESC) = 1 AS is_current
FROM catalog_docs
