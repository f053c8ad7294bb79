SELECT catalog_key, link_no, rel, href, target_key FROM version_links WHERE is_current
