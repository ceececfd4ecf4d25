-- For each cube cell and requested level, the nearest available level (ties: larger pressure), cube nodata rule.
WITH levels(requested_hpa) AS (
    VALUES (1000), (975), (925), (850), (700), (500), (400), (300), (250), (200), (150), (100)
), cells AS (
    SELECT DISTINCT cube_id, lat, lon, pressure_hpa, value FROM grid_cells
), ranked AS (
    SELECT c.cube_id, c.lat, c.lon, l.requested_hpa, c.pressure_hpa AS source_hpa, c.value,
           row_number() OVER (PARTITION BY c.cube_id, c.lat, c.lon, l.requested_hpa
                              ORDER BY abs(c.pressure_hpa - l.requested_hpa), c.pressure_hpa DESC) AS rn
    FROM cells c CROSS JOIN levels l
)
SELECT cube_id, lat, lon, CAST(requested_hpa AS INTEGER) AS requested_hpa, source_hpa,
       CASE WHEN value IS NULL OR NOT isfinite(value) OR value <= -1000 THEN NULL ELSE value END AS value
FROM ranked
WHERE rn = 1
