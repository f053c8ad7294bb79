-- Each catalog's current document.
SELECT catalog_key, document FROM catalog_versions WHERE is_current
