SELECT link.catalog_key, link_no, rel, target_key,
       CASE WHEN coalesce(href, '') = '' THEN 'no_href'
            WHEN target_key IS NULL THEN NULL
            WHEN rel = 'item' THEN if(object_key IS NULL, 'no_item', NULL)
            WHEN target.catalog_key IS NULL THEN 'no_catalog'
            WHEN document IS NULL THEN 'unreadable_catalog' END AS problem
FROM catalog_links AS link
LEFT JOIN current_objects ON object_key = target_key
LEFT JOIN stored_catalogs AS target ON target.catalog_key = target_key
WHERE rel IN ('parent', 'root', 'child', 'item') AND problem IS NOT NULL
