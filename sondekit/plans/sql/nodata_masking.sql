-- Raster rule (NaN or below -1000 missing) and cube rule (only finite values above -1000 kept) per cell.
SELECT cube_id, variable, pressure_hpa, lat, lon,
       CASE WHEN value IS NULL OR isnan(value) OR value < -1000 THEN NULL ELSE value END AS raster_value,
       CASE WHEN value IS NULL OR NOT isfinite(value) OR value <= -1000 THEN NULL ELSE value END AS cube_value
FROM grid_cells
