-- Boundary-layer diagnostics per forecast sounding: lowest inversion, warming to break it, mixing height,
-- transport wind, ventilation index, crossover temperatures, 850 hPa wind, mix-down class and report line.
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
), theta AS (
    SELECT *, (temp_c + 273.15) * pow(1000.0 / pressure_hpa, 0.2854) AS theta_k FROM profiles
), ordered AS (
    SELECT *, row_number() OVER w AS n, lead(temp_c) OVER w AS t_next, lead(height_m) OVER w AS z_next,
           first_value(theta_k) OVER w_all AS theta_sfc
    FROM theta
    WINDOW w AS (PARTITION BY run_id, site_id, model, init_time, valid_time ORDER BY pressure_hpa DESC),
           w_all AS (PARTITION BY run_id, site_id, model, init_time, valid_time ORDER BY pressure_hpa DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), flagged AS (
    SELECT *, coalesce(t_next > temp_c, false) AS up,
           coalesce(t_next > temp_c, false) AND coalesce(z_next > height_m, false) AND height_m <= 2000.0 AS base_cand
    FROM ordered
), flags AS (
    SELECT *, min(n) FILTER (WHERE base_cand) OVER s AS base_n,
           max(height_m) FILTER (WHERE theta_k - theta_sfc <= 1.0) OVER s AS mix_h
    FROM flagged
    WINDOW s AS (PARTITION BY run_id, site_id, model, init_time, valid_time)
), summary AS (
    SELECT run_id, site_id, model, init_time, valid_time,
           arg_min(struct_pack(z := height_m, t := temp_c), n) FILTER (WHERE base_cand) AS base,
           arg_min(struct_pack(z := height_m, t := temp_c, theta := theta_k), n)
               FILTER (WHERE n > base_n AND NOT up) AS top,
           max(mix_h) AS mixing_height_m,
           avg(wind_speed_ms) FILTER (WHERE height_m <= greatest(mix_h, 1.0)) AS transport_wind_ms,
           arg_min(struct_pack(theta := theta_k, td := dewpoint_c), n) AS sfc,
           arg_min(struct_pack(w := wind_speed_ms), n) FILTER (WHERE pressure_hpa = 850) AS w850,
           bool_or(pressure_hpa = 850) AS has_850
    FROM flags
    GROUP BY run_id, site_id, model, init_time, valid_time
), diag AS (
    SELECT run_id, site_id, model, init_time, valid_time,
           base.z AS inv_base_m, CASE WHEN base IS NOT NULL THEN top.z END AS inv_top_m,
           CASE WHEN base IS NOT NULL THEN top.t - base.t END AS inv_strength_c,
           CASE WHEN base IS NOT NULL THEN top.theta - sfc.theta END AS warming_c,
           mixing_height_m, transport_wind_ms, has_850, w850.w AS wind_850_ms,
           6.1094 * exp(17.625 * sfc.td / (243.04 + sfc.td)) AS e
    FROM summary
)
SELECT run_id, site_id, model, init_time, valid_time, inv_base_m, inv_top_m, inv_strength_c, warming_c, mixing_height_m, transport_wind_ms,
       transport_wind_ms * 3.6 AS transport_wind_kmh, mixing_height_m * transport_wind_ms AS ventilation_index,
       243.04 * ln(e / 0.5 / 6.1094) / (17.625 - ln(e / 0.5 / 6.1094)) AS crossover_50_c,
       243.04 * ln(e / 0.3 / 6.1094) / (17.625 - ln(e / 0.3 / 6.1094)) AS crossover_30_c,
       wind_850_ms,
       CASE WHEN NOT has_850 THEN 'no_850'
            WHEN warming_c <= 3.0 AND wind_850_ms >= 10.0 THEN 'plausible'
            WHEN warming_c > 5.0 THEN 'strong_inversion'
            ELSE 'limited' END AS mixdown_class,
       CASE WHEN inv_base_m IS NOT NULL
            THEN printf('Inversion: base ~%.0f m, top ~%.0f m; strength ΔT ≈ %.1f °C. '
                        || 'Estimated surface warming to break to top ≈ %.1f °C.',
                        inv_base_m, inv_top_m, inv_strength_c, warming_c)
            ELSE 'No inversion detected within 2 km AGL.' END AS inversion_text
FROM diag
