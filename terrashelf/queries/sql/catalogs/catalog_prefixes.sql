SELECT object_key, template_no::INT AS template_no, product_name, prefix, rejected
FROM run_keys JOIN key_prefixes USING (object_key)
WHERE run = 'full'
