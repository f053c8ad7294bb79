SELECT DISTINCT folder, product, spatial_id FROM placed_entries
