-- Cells of station-forecast files (file, hour, level, variable) given more than once, with copies and distinct
-- values.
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
)
SELECT file_path, forecast_hour, pressure_hpa, variable, count(*) AS copies, count(DISTINCT value) AS "values"
FROM banded
WHERE variable IS NOT NULL
GROUP BY file_path, forecast_hour, pressure_hpa, variable
HAVING count(*) > 1
