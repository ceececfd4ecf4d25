-- Levels of uploaded wide profiles that carry all six required columns (header names after removing a leading
-- byte-order mark and spaces); rows lacking a required value, or an hour when the file has hours, are dropped;
-- level_ord numbers rows by forecast hour, pressure descending and file line.
WITH split AS (
    SELECT file_path, string_split_regex(content, '\r?\n') AS ls FROM user_files
), headed AS (
    SELECT *, list_transform(string_split(regexp_replace(ls[1], '^' || chr(65279), ''), ','), lambda h: trim(h)) AS header
    FROM split
), data AS (
    SELECT file_path, header, i - 1 AS line_pos, string_split(ls[i], ',') AS cells
    FROM (SELECT *, unnest(range(2, len(ls) + 1)) AS i FROM headed)
    WHERE length(trim(ls[i])) > 0
      AND list_has_all(header, ['pressure_hPa', 'temperature_C', 'dew point temperature_C', 'wind direction_degree',
                                'wind speed_kmh', 'geopotential height_dm'])
), valued AS (
    SELECT file_path, line_pos, list_contains(header, 'forecast_hour') AS has_hour,
           list_transform(['pressure_hPa', 'temperature_C', 'dew point temperature_C', 'wind direction_degree',
                           'wind speed_kmh', 'geopotential height_dm', 'forecast_hour'],
                          lambda name: CASE WHEN list_position(header, name) > 0
                                            AND regexp_full_match(trim(cells[list_position(header, name)]),
                                                                  '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                            THEN TRY_CAST(trim(cells[list_position(header, name)]) AS DOUBLE) END) AS v
    FROM data
), rows AS (
    SELECT file_path, line_pos, v,
           CASE WHEN has_hour AND abs(v[7]) < 2147483648.0 THEN CAST(trunc(v[7]) AS INTEGER) END AS forecast_hour,
           has_hour
    FROM valued
    WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL
      AND v[6] IS NOT NULL
)
SELECT file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY forecast_hour ASC NULLS FIRST, v[1] DESC, line_pos ASC)
           AS level_ord,
       forecast_hour, v[1] AS pressure_hpa, v[2] AS temp_c, v[3] AS dewpoint_c, v[4] AS wind_dir_deg,
       v[5] AS wind_speed_kmh, v[6] AS height_m
FROM rows
WHERE NOT has_hour OR forecast_hour IS NOT NULL
