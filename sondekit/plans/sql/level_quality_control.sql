-- Each assembled level with its dew point and the first physical sanity rule it breaks.
WITH ranked AS (
    SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa, variable,
           CASE WHEN value IS NULL OR isnan(value) OR value <= -1000 THEN NULL ELSE value END AS v,
           row_number() OVER (PARTITION BY run_id, site_id, model, init_time, valid_time, pressure_hpa, variable
                              ORDER BY fetched_at DESC, sample_id ASC) AS rn
    FROM model_samples
    WHERE pressure_hpa IS NOT NULL
), levels AS (
    SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa,
           max(v) FILTER (WHERE rn = 1 AND variable = 'TT') AS tt,
           max(v) FILTER (WHERE rn = 1 AND variable = 'DEPR') AS depr,
           max(v) FILTER (WHERE rn = 1 AND variable = 'WSPD') AS wspd,
           max(v) FILTER (WHERE rn = 1 AND variable = 'WDIR') AS wdir
    FROM ranked
    GROUP BY run_id, site_id, model, init_time, valid_time, pressure_hpa
)
SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa, tt - depr AS dewpoint_c,
       CASE WHEN tt IS NULL OR NOT isfinite(tt) THEN 'bad_temp'
            WHEN tt - depr IS NULL OR NOT isfinite(tt - depr) THEN 'bad_dewpoint'
            WHEN tt - depr > tt + 0.1 THEN 'supersaturated'
            WHEN wspd IS NULL OR NOT isfinite(wspd) OR wdir IS NULL OR NOT isfinite(wdir) THEN 'bad_wind'
       END AS reject_reason
FROM levels
