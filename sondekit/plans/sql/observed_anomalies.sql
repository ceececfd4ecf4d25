-- Temperature and dew point of each observed sounding at the standard levels, linear in ln p, and their departure
-- from the mean of all soundings of the same station, calendar month and hour.
WITH levels AS (
    SELECT * FROM {{observed_sounding_ingest}}
    QUALIFY row_number() OVER (PARTITION BY file_path, pressure_hpa ORDER BY level_ord) = 1
), wanted AS (
    SELECT file_path, wmo_id, valid_time, p FROM (SELECT DISTINCT file_path, wmo_id, valid_time FROM levels),
         (SELECT unnest([1000, 925, 850, 700, 500, 400, 300, 250, 200, 150, 100]) AS p)
), around AS (
    SELECT w.*, min(pressure_hpa) FILTER (pressure_hpa >= p) AS p0, max(pressure_hpa) FILTER (pressure_hpa <= p) AS p1
    FROM wanted w JOIN levels l USING (file_path) GROUP BY ALL
), found AS (
    SELECT r.file_path, p AS pressure_hpa, r.wmo_id, r.valid_time,
           a.temp_c + (b.temp_c - a.temp_c) * CASE WHEN p0 = p1 THEN 0 ELSE ln(p0 / p) / ln(p0 / p1) END AS temp_c,
           a.dewpoint_c + (b.dewpoint_c - a.dewpoint_c) * CASE WHEN p0 = p1 THEN 0 ELSE ln(p0 / p) / ln(p0 / p1) END AS dewpoint_c
    FROM around r JOIN levels a ON a.file_path = r.file_path AND a.pressure_hpa = p0
                  JOIN levels b ON b.file_path = r.file_path AND b.pressure_hpa = p1
)
SELECT file_path, pressure_hpa, wmo_id, valid_time, temp_c, dewpoint_c, count(*) OVER alike AS soundings,
       avg(temp_c) OVER alike AS normal_temp_c, avg(dewpoint_c) OVER alike AS normal_dewpoint_c,
       temp_c - avg(temp_c) OVER alike AS temp_anomaly_c, dewpoint_c - avg(dewpoint_c) OVER alike AS dewpoint_anomaly_c,
       stddev_samp(temp_c) OVER alike AS temp_sd_c
FROM found
WINDOW alike AS (PARTITION BY wmo_id, month(timezone('UTC', valid_time)), hour(timezone('UTC', valid_time)), pressure_hpa)
