-- Per observed file (latest landing): data lines read, levels kept, and lines dropped for a missing pressure,
-- temperature, dew point or humidity.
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
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE v[1] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL) AS levels,
       count(*) - count(*) FILTER (WHERE v[1] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL
                                         AND v[5] IS NOT NULL) AS dropped
FROM valued
GROUP BY file_path
