-- Every assembled level with the latest terrain (GZ) sample of its sounding.
WITH terrain AS (
    SELECT run_id, site_id, model, init_time, valid_time,
           CASE WHEN value IS NULL OR isnan(value) OR value <= -1000 THEN NULL ELSE value END AS surface_elev_m,
           row_number() OVER (PARTITION BY run_id, site_id, model, init_time, valid_time
                              ORDER BY fetched_at DESC, sample_id ASC) AS rn
    FROM model_samples
    WHERE pressure_hpa IS NULL AND variable = 'GZ'
), levels AS (
    SELECT DISTINCT run_id, site_id, model, init_time, valid_time, pressure_hpa
    FROM model_samples
    WHERE pressure_hpa IS NOT NULL
)
SELECT l.run_id, l.site_id, l.model, l.init_time, l.valid_time, l.pressure_hpa, t.surface_elev_m
FROM levels l
LEFT JOIN terrain t
  ON t.rn = 1 AND l.run_id = t.run_id AND l.site_id = t.site_id AND l.model = t.model
 AND l.init_time = t.init_time AND l.valid_time = t.valid_time
