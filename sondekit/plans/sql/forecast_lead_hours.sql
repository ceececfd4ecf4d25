-- Lead hour of each forecast sounding from its run's first step with levels and from its init time.
WITH ranked AS (
    SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa, variable,
           CASE WHEN value IS NULL OR isnan(value) OR value <= -1000 THEN NULL ELSE value END AS v,
           row_number() OVER (PARTITION BY run_id, site_id, model, init_time, valid_time, pressure_hpa, variable
                              ORDER BY fetched_at DESC, sample_id ASC) AS rn
    FROM model_samples
), wide AS (
    SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa,
           max(v) FILTER (WHERE rn = 1 AND variable = 'TT') AS tt,
           max(v) FILTER (WHERE rn = 1 AND variable = 'DEPR') AS depr,
           max(v) FILTER (WHERE rn = 1 AND variable = 'WSPD') AS wspd,
           max(v) FILTER (WHERE rn = 1 AND variable = 'WDIR') AS wdir,
           max(v) FILTER (WHERE rn = 1 AND variable = 'GZ') AS gz
    FROM ranked
    GROUP BY run_id, site_id, model, init_time, valid_time, pressure_hpa
), checked AS (
    SELECT *, tt - depr AS dewpoint_c,
           CASE WHEN tt IS NULL OR NOT isfinite(tt) THEN 'bad_temp'
                WHEN tt - depr IS NULL OR NOT isfinite(tt - depr) THEN 'bad_dewpoint'
                WHEN tt - depr > tt + 0.1 THEN 'supersaturated'
                WHEN wspd IS NULL OR NOT isfinite(wspd) OR wdir IS NULL OR NOT isfinite(wdir) THEN 'bad_wind'
           END AS reject_reason
    FROM wide
), kept AS (
    SELECT *,
           min(valid_time) FILTER (WHERE pressure_hpa IS NOT NULL)
               OVER (PARTITION BY run_id, site_id, model, init_time) AS first_valid,
           max(gz) FILTER (WHERE pressure_hpa IS NULL)
               OVER (PARTITION BY run_id, site_id, model, init_time, valid_time) AS surface_elev_m
    FROM checked
    WHERE pressure_hpa IS NULL OR reject_reason IS NULL
), soundings AS (
    SELECT DISTINCT run_id, site_id, model, init_time, valid_time FROM kept WHERE pressure_hpa IS NOT NULL
)
SELECT run_id, site_id, model, init_time, valid_time,
       CAST(floor((epoch_us(valid_time) - epoch_us(min(valid_time) OVER (PARTITION BY run_id, site_id, model, init_time)))
                  / 3600000000.0) AS INTEGER) AS lead_first_h,
       CAST(floor((epoch_us(valid_time) - epoch_us(init_time)) / 3600000000.0) AS INTEGER) AS lead_init_h
FROM soundings
