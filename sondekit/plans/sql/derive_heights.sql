-- Heights of observed levels: the supplied ones when every level of the file has one, else hypsometric
-- heights from the lowest level (pressure descending, then line order).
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
), vapour AS (
    SELECT *, 6.1094 * exp(17.625 * dewpoint_c / (243.04 + dewpoint_c)) AS e FROM levels
), virtual AS (
    SELECT *, (temp_c + 273.15) * (1.0 + 0.61 * CASE WHEN pressure_hpa - e = 0 THEN NULL
                                                      ELSE 0.622 * e / (pressure_hpa - e) END) AS tv
    FROM vapour
), layers AS (
    SELECT *, 287.05 * ((lag(tv) OVER w + tv) / 2.0) / 9.80665 * ln(lag(pressure_hpa) OVER w / pressure_hpa) AS dz,
           bool_and(height_m IS NOT NULL) OVER (PARTITION BY file_path) AS complete
    FROM virtual
    WINDOW w AS (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC)
)
SELECT file_path, level_ord, pressure_hpa,
       CASE WHEN complete THEN height_m
            ELSE coalesce(sum(dz) OVER (PARTITION BY file_path ORDER BY pressure_hpa DESC, level_ord ASC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) END AS height_out_m,
       CASE WHEN complete THEN 'msl' ELSE 'lowest_level' END AS height_ref
FROM layers
