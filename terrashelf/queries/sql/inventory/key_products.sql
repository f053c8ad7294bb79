-- The configured product of every key that some table mentions.
SELECT object_key, ord, name AS product_name, catalog_structure
FROM (
    SELECT unnest([object_key, regexp_replace(object_key, '_STAC\.json$', '.yaml')]) AS object_key FROM object_inventory
    UNION SELECT text FROM listed_lines
    UNION SELECT first_key FROM decoded_deliveries
) JOIN product_config ON contains(object_key, prefix)
QUALIFY ord = min(ord) OVER (PARTITION BY object_key)
