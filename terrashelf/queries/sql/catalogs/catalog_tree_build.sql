SELECT catalog_key, level, rel, base_url || '/' || target_key AS href FROM built_members, site_config WHERE run = 'full'
UNION ALL
SELECT catalog_key, level, unnest(['self', 'parent', 'root']),
       unnest([base_url || '/' || catalog_key, coalesce(base_url || '/' || above_key, root_catalog), root_catalog])
FROM built_catalogs, site_config
