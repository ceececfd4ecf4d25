-- Temperature, depression and wind samples lined up per sounding level (latest fetch wins, ties: lowest sample_id).
WITH ranked AS (
    SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa, variable,
           CASE WHEN value IS NULL OR isnan(value) OR value <= -1000 THEN NULL ELSE value END AS v,
           row_number() OVER (PARTITION BY run_id, site_id, model, init_time, valid_time, pressure_hpa, variable
                              ORDER BY fetched_at DESC, sample_id ASC) AS rn
    FROM model_samples
    WHERE pressure_hpa IS NOT NULL
)
SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa,
       max(v) FILTER (WHERE rn = 1 AND variable = 'TT') AS tt,
       max(v) FILTER (WHERE rn = 1 AND variable = 'DEPR') AS depr,
       max(v) FILTER (WHERE rn = 1 AND variable = 'WSPD') AS wspd,
       max(v) FILTER (WHERE rn = 1 AND variable = 'WDIR') AS wdir
FROM ranked
GROUP BY run_id, site_id, model, init_time, valid_time, pressure_hpa
