SELECT CNTRY_NAME, CAST(trim(ENUTS2) AS BIGINT) AS region_code, region_name, shape_area_km2, geometry FROM region_boundaries
