-- What each requested path and each stored key says about its product and place.
SELECT folder,
       list_filter(string_split(folder, '/'), lambda s: s NOT IN ('', '.')) AS segments,
       string_split(segments[-1], '_') AS tokens,
       if(segments[1] = 'mangrove_cover', segments[1], concat_ws('/', segments[1], segments[2])) AS product,
       segments[1] || if(len(segments) > 2, ' deep', '') AS top,
       CASE WHEN product = 'L2/sentinel-2-nrt'
                 AND segments[-2] IN ('NBAR', 'NBART', 'QA', 'SUPPLEMENTARY', 'LAMBERTIAN') THEN 'scene'
            WHEN segments[1] = 'item_v2' OR top = 'hltc deep' THEN 'tidal'
            WHEN top = 'nidem deep' THEN 'elevation'
            WHEN segments[1] IN ('geomedian-australia', 'WOfS', 'fractional-cover')
                 OR top = 'bare-earth deep' THEN 'gridded'
            WHEN segments[1] = 'weathering-intensity'
                 OR top IN ('projects deep', 'multi-scale-topographic-position deep') THEN 'continental' END AS family,
       if(family = 'continental', ' ', '<none>') AS placeholder,
       CASE family
            WHEN 'scene' THEN coalesce(string_split(segments[-3], '_')[-2][2:], '<none>')
            WHEN 'tidal' THEN coalesce(tokens[3], '<none>')
            WHEN 'elevation' THEN tokens[2]
            WHEN 'gridded' THEN list_filter(segments, lambda s: s ^@ 'x_')[-1][3:] || ','
                                || list_filter(segments, lambda s: s ^@ 'y_')[-1][3:]
            ELSE placeholder END AS spatial_id,
       CASE family
            WHEN 'tidal' THEN string_split(split_part(segments[-1], '.tif', 1), '_')[5]
            WHEN 'elevation' THEN tokens[4]
            ELSE placeholder END AS lat,
       CASE family WHEN 'tidal' THEN tokens[4] WHEN 'elevation' THEN tokens[3] ELSE placeholder END AS lon
FROM (SELECT folder FROM stats_members UNION SELECT object_key FROM object_inventory)
