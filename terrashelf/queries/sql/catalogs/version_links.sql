-- The resolved links of every published version.
SELECT write_id, catalog_key, written_at, is_current, link_no,
       json_extract_string(link, '$.rel') AS rel, json_extract_string(link, '$.href') AS href,
       CASE WHEN starts_with(href, base_url || '/') THEN href[length(base_url) + 2:]
            WHEN href IS NULL OR href = '' OR contains(href, '://') THEN NULL
            WHEN starts_with(href, '/') THEN href[2:]
            ELSE list_reduce(
                string_split(href, '/'),
                lambda path, segment: CASE segment
                    WHEN '.' THEN path
                    WHEN '..' THEN regexp_replace(path, '/[^/]*$', '')
                    ELSE path || '/' || segment END,
                regexp_extract('/' || catalog_key, '(?s)^(/.+)/', 1)
            )[2:] END AS target_key
FROM (SELECT *, unnest(links) AS link, (generate_subscripts(links, 1) - 1)::INT AS link_no FROM catalog_versions),
     site_config
