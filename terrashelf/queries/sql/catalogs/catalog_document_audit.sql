WITH checks AS (
    SELECT catalog_key, bool_or(coalesce(href, '') = '' OR coalesce(rel, '') = '') AS has_bad_link,
           bool_or(rel = 'self' AND target_key = catalog_key) AS has_self
    FROM catalog_links GROUP BY catalog_key
), fields AS (
    SELECT *, json_extract_string(document, ['stac_version', 'id', 'description', 'license']) AS texts,
           try_cast(json_extract(document, '$.extent.spatial[*]') AS DOUBLE[]) AS spatial,
           if(json_type(document, 'links') = 'ARRAY', json_array_length(document, 'links'), NULL) AS links,
           if(json_type(document, 'providers') = 'ARRAY', json_array_length(document, 'providers'), NULL) AS providers
    FROM stored_catalogs
)
SELECT catalog_key,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN list_count(texts[:3]) < 3 OR links IS NULL THEN 'missing_field'
            WHEN has_bad_link THEN 'bad_link'
            WHEN has_self THEN 'ok'
            ELSE 'no_self' END AS status,
       texts[1] AS stac_version, texts[2] AS id, texts[4] AS license,
       links::BIGINT AS link_count, providers::BIGINT AS provider_count,
       spatial[1] AS west, spatial[2] AS south, spatial[3] AS east, spatial[4] AS north
FROM fields LEFT JOIN checks USING (catalog_key)
