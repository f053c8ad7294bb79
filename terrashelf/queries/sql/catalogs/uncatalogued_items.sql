SELECT item.object_key AS item_key, product_name, prefix || '/catalog.json' AS parent_key,
       catalog_key IS NOT NULL AS parent_published
FROM current_objects AS item
ANTI JOIN catalog_links ON rel = 'item' AND target_key = item.object_key
LEFT JOIN key_prefixes ON is_last AND key_prefixes.object_key = regexp_replace(item.object_key, '_STAC\.json$', '.yaml')
LEFT JOIN stored_catalogs ON catalog_key = prefix || '/catalog.json'
WHERE ends_with(item.object_key, '_STAC.json')
