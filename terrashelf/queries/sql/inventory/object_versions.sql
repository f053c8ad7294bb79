-- Each version once, with the instant of its time text.
SELECT DISTINCT *,
       regexp_matches(object_key, '\.(TIF|tif|tiff)$') AS is_image,
       try_cast(CASE
           WHEN regexp_full_match(last_modified, '\d{4}-\d\d-\d\d') THEN last_modified || ' 00:00:00Z'
           WHEN regexp_full_match(
               last_modified, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
           THEN last_modified || if(regexp_matches(last_modified, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
       END AS TIMESTAMPTZ) AS modified_at
FROM object_inventory
