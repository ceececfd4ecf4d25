-- Names of each observed sounding's products, with the first station that has the file's WMO id.
WITH files AS (
    SELECT DISTINCT file_path, wmo_id, valid_time FROM {{observed_sounding_ingest}}
), first_station AS (
    SELECT * FROM stations WHERE wmo_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY wmo_id ORDER BY line_no) = 1
), named AS (
    SELECT f.*, CASE WHEN trim(s.iata_code) <> '' THEN s.iata_code ELSE CAST(f.wmo_id AS VARCHAR) END AS site,
           s.name AS station_name, s.lat, s.lon, CAST(s.elev_m AS INTEGER) AS elev_m,
           strftime(timezone('UTC', f.valid_time), '%Y%m%d') AS day, strftime(timezone('UTC', f.valid_time), '%H') AS hour
    FROM files f LEFT JOIN first_station s ON f.wmo_id = s.wmo_id
)
SELECT file_path, wmo_id, valid_time, site, station_name, lat, lon, elev_m,
       'Observed Skew-T for ' || coalesce(station_name, site) || ' valid ' || day || ' ' || hour || 'UTC' AS title,
       site || '_obs_' || day || '_' || hour || 'UTC_skewT' AS product_name,
       site || '_obs_' || day || '_' || hour || 'UTC_skewT_loweratmos' AS zoom_product_name
FROM named
