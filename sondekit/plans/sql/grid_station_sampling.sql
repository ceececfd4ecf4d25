-- Profile values at each station from every cube whose latitude and longitude ranges contain it (edges included):
-- the cube's nearest latitude and nearest longitude, each on its own axis (ties: larger), one row per level.
WITH extents AS (
    SELECT cube_id, any_value(model) AS model, any_value(valid_time) AS valid_time, any_value(variable) AS variable,
           min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
    FROM grid_cells GROUP BY cube_id
), pairs AS (
    SELECT s.line_no, s.lat, s.lon, e.*
    FROM stations s JOIN extents e
      ON s.lat BETWEEN e.lat_min AND e.lat_max AND s.lon BETWEEN e.lon_min AND e.lon_max
), lats AS (
    SELECT DISTINCT cube_id, lat AS v FROM grid_cells
), lons AS (
    SELECT DISTINCT cube_id, lon AS v FROM grid_cells
), snapped AS (
    SELECT p.line_no, p.cube_id, p.model, p.valid_time, p.variable,
           (SELECT v FROM lats a WHERE a.cube_id = p.cube_id ORDER BY abs(a.v - p.lat), a.v DESC LIMIT 1) AS grid_lat,
           (SELECT v FROM lons o WHERE o.cube_id = p.cube_id ORDER BY abs(o.v - p.lon), o.v DESC LIMIT 1) AS grid_lon
    FROM pairs p
), cells AS (
    SELECT cube_id, lat, lon, pressure_hpa, any_value(value) AS value
    FROM grid_cells GROUP BY cube_id, lat, lon, pressure_hpa
)
SELECT n.line_no, n.cube_id, n.model, n.valid_time, n.variable, c.pressure_hpa, n.grid_lat, n.grid_lon,
       CASE WHEN c.value IS NOT NULL AND isfinite(c.value) AND c.value > -1000 THEN c.value END AS value
FROM snapped n JOIN cells c ON c.cube_id = n.cube_id AND c.lat = n.grid_lat AND c.lon = n.grid_lon
