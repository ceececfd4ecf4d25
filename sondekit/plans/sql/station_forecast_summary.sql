-- Boundary-layer diagnostics per station-forecast file and lead hour (wind in m/s from km/h), heights as for
-- observed files.
WITH levels AS (
    WITH latest AS (
        SELECT file_path, content
        FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, content DESC) AS rn
              FROM fx_files)
        WHERE rn = 1
    ), split AS (
        SELECT file_path, string_split_regex(content, '\r?\n') AS ls FROM latest
    ), headed AS (
        SELECT *, list_transform(string_split(ls[2], ','), lambda h: trim(h)) AS header FROM split
    ), data AS (
        SELECT file_path, header, string_split(ls[i], ',') AS cells
        FROM (SELECT *, unnest(range(4, len(ls) + 1)) AS i FROM headed)
        WHERE length(trim(ls[i])) > 0
    ), raw AS (
        SELECT file_path,
               list_transform(['Fcst_Hr', 'Level', 'Value'],
                              lambda name: CASE WHEN list_position(header, name) > 0
                                                AND regexp_full_match(trim(cells[list_position(header, name)]),
                                                                      '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                THEN TRY_CAST(trim(cells[list_position(header, name)]) AS DOUBLE) END) AS v,
               CASE WHEN list_position(header, 'Variable') > 0
                    THEN upper(trim(cells[list_position(header, 'Variable')])) END AS variable
        FROM data
    ), cells AS (
        SELECT file_path,
               upper(regexp_extract(file_path, '^datamart/(\d{8})/(\d{2})/ProgTephi_\d{2}_([A-Za-z0-9]+)\.csv$', 3))
                   AS station_code,
               timezone('UTC', try_strptime(
                   regexp_extract(file_path, '^datamart/(\d{8})/(\d{2})/ProgTephi_\d{2}_([A-Za-z0-9]+)\.csv$', 1) || ' '
                   || regexp_extract(file_path, '^datamart/(\d{8})/(\d{2})/ProgTephi_\d{2}_([A-Za-z0-9]+)\.csv$', 2),
                   '%Y%m%d %H')) AS init_time,
               CASE WHEN v[1] = floor(v[1]) THEN CAST(v[1] AS INTEGER) END AS forecast_hour,
               v[2] AS pressure_hpa, variable, v[3] AS value
        FROM raw
    ), banded AS (
        SELECT * FROM cells
        WHERE pressure_hpa BETWEEN 100.0 AND 1015.0 AND forecast_hour IN (0, 6, 12, 18, 24, 36, 48)
    ), wide AS (
        SELECT file_path, station_code, init_time, forecast_hour, pressure_hpa,
               max(value) FILTER (WHERE variable = 'TT') AS tt,
               max(value) FILTER (WHERE variable = 'ES') AS es,
               max(value) FILTER (WHERE variable = 'UV') AS uv,
               max(value) FILTER (WHERE variable = 'WD') AS wd,
               max(value) FILTER (WHERE variable = 'GZ') AS gz,
           count(variable) > count(DISTINCT variable) AS repeated
        FROM banded
        GROUP BY file_path, station_code, init_time, forecast_hour, pressure_hpa
    )
    SELECT file_path, station_code, init_time, forecast_hour, init_time + to_hours(forecast_hour) AS valid_time,
           pressure_hpa, tt AS temp_c, tt - es AS dewpoint_c, wd AS wind_dir_deg, uv * 1.852 AS wind_speed_kmh,
           gz * 10.0 AS height_m
    FROM wide
    WHERE NOT repeated AND tt IS NOT NULL AND es IS NOT NULL
), usable AS (
    SELECT *, wind_speed_kmh / 3.6 AS wind_speed_ms FROM levels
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
           bool_and(height_m IS NOT NULL) OVER (PARTITION BY file_path, forecast_hour) AS complete,
           first_value(height_m) OVER (PARTITION BY file_path, forecast_hour ORDER BY pressure_hpa DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS h0
    FROM virtual
    WINDOW w AS (PARTITION BY file_path, forecast_hour ORDER BY pressure_hpa DESC)
), summed AS (
    SELECT *, coalesce(sum(dz) OVER (PARTITION BY file_path, forecast_hour ORDER BY pressure_hpa DESC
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
    WINDOW w AS (PARTITION BY file_path, forecast_hour ORDER BY pressure_hpa DESC),
           w_all AS (PARTITION BY file_path, forecast_hour ORDER BY pressure_hpa DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), flagged AS (
    SELECT *, coalesce(t_next > temp_c, false) AS up,
           coalesce(t_next > temp_c, false) AND coalesce(z_next > height_m, false) AND height_m <= 2000.0 AS base_cand
    FROM ordered
), flags AS (
    SELECT *, min(n) FILTER (WHERE base_cand) OVER s AS base_n,
           max(height_m) FILTER (WHERE theta_k - theta_sfc <= 1.0) OVER s AS mix_h
    FROM flagged
    WINDOW s AS (PARTITION BY file_path, forecast_hour)
), summary AS (
    SELECT file_path, forecast_hour, any_value(station_code) AS station_code, any_value(valid_time) AS valid_time, 
           arg_min(struct_pack(z := height_m, t := temp_c), n) FILTER (WHERE base_cand) AS base,
           arg_min(struct_pack(z := height_m, t := temp_c, theta := theta_k), n)
               FILTER (WHERE n > base_n AND NOT up) AS top,
           max(mix_h) AS mixing_height_m,
           avg(wind_speed_ms) FILTER (WHERE height_m <= greatest(mix_h, 1.0)) AS transport_wind_ms,
           arg_min(struct_pack(theta := theta_k, td := dewpoint_c), n) AS sfc,
           arg_min(struct_pack(w := wind_speed_ms), n) FILTER (WHERE pressure_hpa = 850) AS w850,
           bool_or(pressure_hpa = 850) AS has_850
    FROM flags
    GROUP BY file_path, forecast_hour
), diag AS (
    SELECT file_path, forecast_hour, station_code, valid_time,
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
SELECT file_path, forecast_hour, station_code, valid_time, inv_base_m, inv_top_m, inv_strength_c, warming_c,
       mixing_height_m, transport_wind_ms, ventilation_index, crossover_50_c, crossover_30_c, mixdown_class
FROM final
