-- Requests that cannot be served: the first broken request rule, else the first failing model's reason
-- (station not found, outside the model's box, observed station without a WMO id) in HRDPS, RDPS, GDPS order.
WITH validation AS (
    WITH req AS (
        SELECT r.request_id, r.hour, r.model, r.station_id,
               CASE WHEN length(r.input_file) > 0 THEN 'file'
                    WHEN length(trim(r.station_id)) > 0 THEN 'station'
                    WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN 'point'
                    ELSE 'none' END AS mode,
               lower(trim(r.kind)) AS k,
               CASE WHEN regexp_full_match(replace(trim(r.date), '-', ''), '[0-9]{8}')
                    THEN CAST(try_strptime(replace(trim(r.date), '-', ''), '%Y%m%d') AS DATE) END AS d,
               CAST(timezone('UTC', r.submitted_at) AS DATE) AS as_of_date,
               EXISTS (SELECT 1 FROM user_files u WHERE u.file_path = r.input_file) AS known
        FROM sounding_requests r
    )
    SELECT request_id, mode,
           CASE WHEN k IS NULL OR k NOT IN ('obs', 'fx') THEN 'bad_kind'
                WHEN hour IS NULL OR hour NOT IN ('00', '06', '12', '18') THEN 'bad_hour'
                WHEN model IS NULL OR upper(trim(model)) NOT IN ('HRDPS', 'RDPS', 'GDPS', 'ALL') THEN 'bad_model'
                WHEN mode = 'file' AND NOT known THEN 'file_not_found'
                WHEN mode = 'station' AND NOT regexp_full_match(trim(station_id), '[A-Za-z0-9]{3,5}') THEN 'bad_station_id'
                WHEN mode = 'none' THEN 'no_location'
                WHEN k = 'obs' AND mode = 'point' THEN 'obs_needs_station'
                WHEN d IS NULL THEN 'bad_date'
                WHEN d > as_of_date THEN 'future_date'
                WHEN k = 'fx' AND d < as_of_date - INTERVAL 30 DAY THEN 'forecast_expired'
           END AS reject_reason
    FROM req
), stn AS (
    SELECT row_number() OVER (ORDER BY line_no) AS station_ord, line_no, lat, lon, CAST(elev_m AS INTEGER) AS elev_m,
           name, iata_code, upper(trim(iata_code)) AS code_upper, CAST(wmo_id AS INTEGER) AS wmo_id,
           CAST(round_even(lat * 10, 0) AS BIGINT) AS cell_lat, CAST(round_even(lon * 10, 0) AS BIGINT) AS cell_lon
    FROM stations
), req AS (
    SELECT r.*, v.mode, lower(trim(r.kind)) AS k, upper(trim(r.model)) AS m, trim(r.station_id) AS sid
    FROM sounding_requests r JOIN validation v USING (request_id)
    WHERE v.reject_reason IS NULL
), hit AS (
    SELECT q.request_id,
           coalesce((SELECT min(s.line_no) FROM stn s
                     WHERE q.mode = 'station' AND regexp_full_match(q.sid, '[0-9]+') AND s.wmo_id = TRY_CAST(q.sid AS BIGINT)),
                    (SELECT min(s.line_no) FROM stn s
                     WHERE q.mode = 'station' AND NOT regexp_full_match(q.sid, '[0-9]+') AND length(q.sid) > 0
                       AND s.code_upper = upper(q.sid)),
                    (SELECT min(s.line_no) FROM stn s
                     WHERE q.mode = 'point' AND s.cell_lat = CAST(round_even(q.lat * 10, 0) AS BIGINT)
                       AND s.cell_lon = CAST(round_even(q.lon * 10, 0) AS BIGINT))) AS line_no,
           (SELECT min(s.line_no) FROM stn s
            WHERE q.mode = 'station' AND regexp_full_match(q.sid, '[0-9]+') AND s.wmo_id = TRY_CAST(q.sid AS BIGINT))
               IS NOT NULL AS by_wmo
    FROM req q
), resolved AS (
    SELECT q.request_id, q.mode, q.k, q.m,
           CASE WHEN q.mode = 'station' THEN CASE WHEN s.line_no IS NULL THEN 'none' WHEN h.by_wmo THEN 'wmo' ELSE 'code' END
                WHEN q.mode = 'point' THEN CASE WHEN s.line_no IS NULL THEN 'point' ELSE 'cell' END
                WHEN q.mode = 'file' THEN 'file' END AS match_type,
           s.station_ord,
           CASE WHEN s.line_no IS NOT NULL THEN s.iata_code WHEN q.mode = 'point' THEN 'UNKN'
                WHEN q.mode = 'file' THEN 'FILE' END AS code,
           CASE WHEN s.line_no IS NOT NULL THEN s.wmo_id WHEN q.mode = 'point' THEN 99999
                WHEN q.mode = 'file' THEN 0 END AS wmo_id,
           CASE WHEN s.line_no IS NOT NULL THEN s.name
                WHEN q.mode = 'point' THEN printf('Point %.2fN, %.2fE', round_even(q.lat, 2), round_even(q.lon, 2))
                WHEN q.mode = 'file' THEN 'User file' END AS name,
           CASE WHEN s.line_no IS NOT NULL THEN s.lat WHEN q.mode = 'point' THEN q.lat WHEN q.mode = 'file' THEN 0.0 END AS lat,
           CASE WHEN s.line_no IS NOT NULL THEN s.lon WHEN q.mode = 'point' THEN q.lon WHEN q.mode = 'file' THEN 0.0 END AS lon,
           CASE WHEN s.line_no IS NOT NULL THEN s.elev_m WHEN q.mode IN ('point', 'file') THEN 0 END AS elev_m
    FROM req q JOIN hit h USING (request_id) LEFT JOIN stn s ON s.line_no = h.line_no
), boxes AS (
    SELECT * FROM (VALUES ('HRDPS', 37.5, 68.0, -142.0, -45.0), ('RDPS', 30.0, 75.0, -155.0, -35.0),
                          ('GDPS', -90.0, 90.0, -180.0, 180.0)) AS t(model, lat0, lat1, lon0, lon1)
), expanded AS (
    SELECT request_id, CAST(NULL AS VARCHAR) AS model FROM resolved WHERE k = 'obs'
    UNION ALL
    SELECT request_id, unnest(['HRDPS', 'RDPS', 'GDPS']) FROM resolved WHERE k = 'fx' AND m = 'ALL'
    UNION ALL
    SELECT request_id, m FROM resolved WHERE k = 'fx' AND m <> 'ALL'
), in_box AS (
    SELECT e.request_id, e.model,
           coalesce(r.lat BETWEEN b.lat0 AND b.lat1 AND r.lon BETWEEN b.lon0 AND b.lon1, false) AS inside
    FROM expanded e JOIN resolved r USING (request_id) LEFT JOIN boxes b ON b.model = e.model
), routed AS (
    SELECT i.request_id, i.model, r.mode, r.match_type, r.k,
           CASE WHEN r.mode = 'file' THEN 'user_file'
                WHEN r.mode = 'station' AND r.match_type = 'none' THEN 'rejected'
                WHEN r.k = 'obs' THEN CASE WHEN r.wmo_id IS NOT NULL AND r.wmo_id <> 99999 THEN 'observed' ELSE 'rejected' END
                WHEN i.model = 'RDPS' AND r.match_type <> 'none' AND coalesce(r.code <> 'UNKN', true)
                     AND r.station_ord IS NOT NULL THEN 'station_forecast'
                WHEN i.inside THEN 'gridded'
                ELSE 'rejected' END AS source
    FROM in_box i JOIN resolved r USING (request_id)
), failing AS (
    SELECT request_id,
           CASE WHEN mode = 'station' AND match_type = 'none' THEN 'station_not_found'
                WHEN k = 'fx' THEN 'outside_domain' ELSE 'no_wmo_id' END AS reason,
           coalesce(list_position(['HRDPS', 'RDPS', 'GDPS'], model), 0) AS model_rank
    FROM routed WHERE source = 'rejected'
)
SELECT request_id, reject_reason AS reason FROM validation WHERE reject_reason IS NOT NULL
UNION ALL
SELECT request_id, arg_min(reason, model_rank) AS reason FROM failing GROUP BY request_id
