-- Each key's latest version.
SELECT *, count(*) OVER (PARTITION BY object_key) AS version_count
FROM object_versions
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC NULLS LAST, version_id DESC) = 1
