-- Each delivery once, with its outcome and its product.
SELECT decoded_deliveries.*, bucket, object_key, outcome, coalesce(product_name, '(none)') AS product_name
FROM decoded_deliveries JOIN message_triage USING (delivery_id) LEFT JOIN key_products USING (object_key)
