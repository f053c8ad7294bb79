-- The catalog folder that each template of its product gives each metadata key.
WITH patterns AS (
    SELECT object_key, product_name, i - 1 AS template_no, i = len(catalog_structure) AS is_last,
           regexp_replace(catalog_structure[i], '([^\w{}:/ ])', '\\\1', 'g')
               .regexp_replace('\{\w+\}', '.+?', 'g')
               .regexp_replace('\{\w+:(\d+)\}', '.{\1,}?', 'g') AS pattern
    FROM key_products, generate_series(1, len(catalog_structure)) AS levels(i)
    WHERE ends_with(object_key, '.yaml')
), matched AS (
    SELECT *, nullif(regexp_extract(object_key, '(?is)^(.+?/' || pattern || '|' || pattern || ')/.', 1), '') AS prefix
    FROM patterns
)
SELECT *, bool_or(prefix IS NULL) OVER (PARTITION BY object_key) AS rejected FROM matched
