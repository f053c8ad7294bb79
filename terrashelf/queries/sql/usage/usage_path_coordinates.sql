SELECT folder, lat, lon FROM path_facts SEMI JOIN usage_entries USING (folder)
