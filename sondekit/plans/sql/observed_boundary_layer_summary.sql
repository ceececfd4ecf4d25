-- Boundary-layer diagnostics per observed file: levels with wind, heights from the supplied ones relative to the
-- first level when complete, else hypsometric; then the forecast diagnostics, ordered by pressure and file line.
WITH levels AS (
    WITH latest AS (
        SELECT file_path, landed_at, content
        FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, content DESC) AS rn
              FROM obs_files)
        WHERE rn = 1
    ), split AS (
        SELECT file_path, landed_at, string_split_regex(content, '\r?\n') AS ls FROM latest
    ), headed AS (
        SELECT *, list_transform(string_split(ls[1], ','), lambda h: trim(h)) AS header FROM split
    ), data AS (
        SELECT file_path, landed_at, header, i - 1 AS level_ord, string_split(ls[i], ',') AS cells
        FROM (SELECT *, unnest(range(2, len(ls) + 1)) AS i FROM headed)
        WHERE length(trim(ls[i])) > 0
    ), typed AS (
        SELECT file_path, landed_at, level_ord,
               list_transform(['pressure_hPa', 'geopotential height_m', 'temperature_C', 'dew point temperature_C',
                               'relative humidity_%', 'wind direction_degree', 'wind speed_m/s'],
                              lambda name: CASE WHEN list_position(header, name) > 0
                                                THEN trim(cells[list_position(header, name)]) END) AS raw
        FROM data
    ), valued AS (
        SELECT file_path, landed_at, level_ord,
               list_transform(raw, lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                  THEN TRY_CAST(t AS DOUBLE) END) AS v
        FROM typed
    )
    SELECT file_path,
           TRY_CAST(regexp_extract(file_path, '^uw/(\d{4}-\d{2}-\d{2})/(\d{2})/(\d+)\.csv$', 3) AS INTEGER) AS wmo_id,
           timezone('UTC', try_strptime(regexp_extract(file_path, '^uw/(\d{4}-\d{2}-\d{2})/(\d{2})/(\d+)\.csv$', 1) || ' '
                                        || regexp_extract(file_path, '^uw/(\d{4}-\d{2}-\d{2})/(\d{2})/(\d+)\.csv$', 2),
                                        '%Y-%m-%d %H')) AS valid_time,
           CAST(level_ord AS BIGINT) AS level_ord,
           v[1] AS pressure_hpa, v[2] AS height_m, v[3] AS temp_c, v[4] AS dewpoint_c, v[5] AS rh_pct,
           v[6] AS wind_dir_deg, v[7] AS wind_speed_ms, v[7] * 3.6 AS wind_speed_kmh, landed_at
    FROM valued
    WHERE v[1] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL
), usable AS (
    SELECT * FROM levels
), usable_wind AS (
    SELECT * FROM usable WHERE wind_speed_ms IS NOT NULL
), vapour AS (
    SELECT *, 6.1094 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)) AS e FROM usable_wind
), virtual AS (
    SELECT *, (temp_c + 273.15) * (1.0 + 0.61 * CASE WHEN pressure_hpa - e = 0 THEN NULL
                                                      ELSE 0.622 * e / (pressure_hpa - e) END) AS tv
    FROM vapour
), layers AS (
    SELECT *, 287.05 * ((lag(tv) OVER w + tv) / 2.0) / 9.80665 * ln(lag(pressure_hpa) OVER w / pressure_hpa) AS dz,
           bool_and(height_m IS NOT NULL) OVER (PARTITION BY file_path) AS complete,
           first_value(height_m) OVER (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS h0
    FROM virtual
    WINDOW w AS (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC)
), summed AS (
    SELECT *, coalesce(sum(dz) OVER (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS derived
    FROM layers
), heighted AS (
    SELECT * REPLACE (CASE WHEN complete THEN height_m - h0 ELSE derived END AS height_m) FROM summed
), theta AS (
    SELECT *, (temp_c + 273.15) * pow(1000.0 / pressure_hpa, 0.2854) AS theta_k FROM heighted
), ordered AS (
    SELECT *, row_number() OVER w AS n, lead(temp_c) OVER w AS t_next, lead(height_m) OVER w AS z_next,
           first_value(theta_k) OVER w_all AS theta_sfc
    FROM theta
    WINDOW w AS (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC),
           w_all AS (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), flagged AS (
    SELECT *, coalesce(t_next > temp_c, false) AS up,
           coalesce(t_next > temp_c, false) AND coalesce(z_next > height_m, false) AND height_m <= 2000.0 AS base_cand
    FROM ordered
), flags AS (
    SELECT *, min(n) FILTER (WHERE base_cand) OVER s AS base_n,
           max(height_m) FILTER (WHERE theta_k - theta_sfc <= 1.0) OVER s AS mix_h
    FROM flagged
    WINDOW s AS (PARTITION BY file_path)
), summary AS (
    SELECT file_path, any_value(wmo_id) AS wmo_id, any_value(valid_time) AS valid_time, 
           arg_min(struct_pack(z := height_m, t := temp_c), n) FILTER (WHERE base_cand) AS base,
           arg_min(struct_pack(z := height_m, t := temp_c, theta := theta_k), n)
               FILTER (WHERE n > base_n AND NOT up) AS top,
           max(mix_h) AS mixing_height_m,
           avg(wind_speed_ms) FILTER (WHERE height_m <= greatest(mix_h, 1.0)) AS transport_wind_ms,
           arg_min(struct_pack(theta := theta_k, td := dewpoint_c), n) AS sfc,
           arg_min(struct_pack(w := wind_speed_ms), n) FILTER (WHERE pressure_hpa = 850) AS w850,
           bool_or(pressure_hpa = 850) AS has_850
    FROM flags
    GROUP BY file_path
), diag AS (
    SELECT file_path, wmo_id, valid_time,
           base.z AS inv_base_m, CASE WHEN base IS NOT NULL THEN top.z END AS inv_top_m,
           CASE WHEN base IS NOT NULL THEN top.t - base.t END AS inv_strength_c,
           CASE WHEN base IS NOT NULL THEN top.theta - sfc.theta END AS warming_c,
           mixing_height_m, transport_wind_ms, has_850, w850.w AS wind_850_ms,
           6.1094 * exp(17.625 * sfc.td / (243.04 + sfc.td)) AS e
    FROM summary
), final AS (
    SELECT *, transport_wind_ms * 3.6 AS transport_wind_kmh, mixing_height_m * transport_wind_ms AS ventilation_index,
           243.04 * ln(e / 0.5 / 6.1094) / (17.625 - ln(e / 0.5 / 6.1094)) AS crossover_50_c,
           243.04 * ln(e / 0.3 / 6.1094) / (17.625 - ln(e / 0.3 / 6.1094)) AS crossover_30_c,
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
)
SELECT file_path, wmo_id, valid_time, inv_base_m, inv_top_m, inv_strength_c, warming_c, mixing_height_m,
       transport_wind_ms, transport_wind_kmh, ventilation_index, crossover_50_c, crossover_30_c, wind_850_ms,
       mixdown_class, inversion_text
FROM final
