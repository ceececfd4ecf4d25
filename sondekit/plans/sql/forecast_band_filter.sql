-- Lower-atmosphere view: forecast levels at or below the 500 hPa surface, above ground.
WITH profiles AS (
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
    ), vapour AS (
        SELECT *, 6.1094 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)) AS e
        FROM kept WHERE pressure_hpa IS NOT NULL
    ), virtual AS (
        SELECT *, (tt + 273.15) * (1.0 + 0.61 * CASE WHEN pressure_hpa - e = 0 THEN NULL
                                                      ELSE 0.622 * e / (pressure_hpa - e) END) AS tv
        FROM vapour
    ), layers AS (
        SELECT *,
               287.05 * ((lag(tv) OVER w + tv) / 2.0) / 9.80665 * ln(lag(pressure_hpa) OVER w / pressure_hpa) AS dz,
               CASE WHEN wdir % 360.0 < 0 THEN (wdir % 360.0 + 360.0) % 360.0 ELSE wdir % 360.0 END AS dir_mod
        FROM virtual
        WINDOW w AS (PARTITION BY run_id, site_id, model, init_time, valid_time ORDER BY pressure_hpa DESC)
    )
    SELECT run_id, site_id, model, init_time, valid_time,
           CAST(floor((epoch_us(valid_time) - epoch_us(first_valid)) / 3600000000.0) AS INTEGER) AS forecast_hour,
           pressure_hpa, tt AS temp_c, dewpoint_c, wspd AS wind_speed_ms,
           CASE WHEN wspd = 0.0 THEN 0.0 WHEN dir_mod >= 360.0 THEN dir_mod - 360.0 ELSE dir_mod END AS wind_dir_deg,
           surface_elev_m,
           coalesce(sum(dz) OVER (PARTITION BY run_id, site_id, model, init_time, valid_time ORDER BY pressure_hpa DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS height_m
    FROM layers
)
SELECT run_id, site_id, model, init_time, valid_time, pressure_hpa, temp_c, dewpoint_c, height_m
FROM profiles
WHERE pressure_hpa >= 500 AND height_m > 0
