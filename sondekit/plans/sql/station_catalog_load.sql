-- Typed station dimension in file order, with upper-cased code and 0.1-degree cell (half to even).
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS station_ord, CAST(line_no AS BIGINT) AS line_no,
       lat, lon, CAST(elev_m AS INTEGER) AS elev_m, CAST(rdps_elev_m AS INTEGER) AS rdps_elev_m, name, country, prov,
       coalesce(lower(trim(upperair_obs)) = 'y', false) AS upperair, iata_code,
       upper(trim(iata_code)) AS code_upper, CAST(wmo_id AS INTEGER) AS wmo_id,
       CAST(round_even(lat * 10, 0) AS BIGINT) AS cell_lat, CAST(round_even(lon * 10, 0) AS BIGINT) AS cell_lon
FROM stations
