SELECT CNTRY_NAME, ENUTS2, region_name, shape_area_km2, geometry FROM region_boundaries
WHERE CNTRY_NAME = 'Aurelia' AND geometry IS NOT NULL
