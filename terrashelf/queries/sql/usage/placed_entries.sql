-- The monthly entries with their product and tile.
SELECT usage_entries.*, product, spatial_id
FROM usage_entries JOIN path_facts USING (folder)
