-- Valid requests, one row per requested model: fx for all models gives HRDPS, RDPS and GDPS; obs has no model.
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
), valid AS (
    SELECT r.request_id, lower(trim(r.kind)) AS k, upper(trim(r.model)) AS m
    FROM sounding_requests r JOIN validation v USING (request_id)
    WHERE v.reject_reason IS NULL
)
SELECT request_id, NULL::VARCHAR AS model FROM valid WHERE k = 'obs'
UNION ALL
SELECT request_id, unnest(['HRDPS', 'RDPS', 'GDPS']) AS model FROM valid WHERE k = 'fx' AND m = 'ALL'
UNION ALL
SELECT request_id, m AS model FROM valid WHERE k = 'fx' AND m <> 'ALL'
