-- First station (smallest line_no) by WMO number for all-digit ids, else by code ignoring case.
WITH req AS (
    SELECT request_id, trim(station_id) AS sid FROM sounding_requests WHERE station_id IS NOT NULL
), by_wmo AS (
    SELECT r.request_id, min(s.line_no) AS line_no
    FROM req r JOIN stations s
      ON regexp_full_match(r.sid, '[0-9]+') AND s.wmo_id = TRY_CAST(r.sid AS BIGINT)
    GROUP BY r.request_id
), by_code AS (
    SELECT r.request_id, min(s.line_no) AS line_no
    FROM req r JOIN stations s
      ON NOT regexp_full_match(r.sid, '[0-9]+') AND length(r.sid) > 0 AND upper(trim(s.iata_code)) = upper(r.sid)
    GROUP BY r.request_id
)
SELECT r.request_id,
       CASE WHEN w.line_no IS NOT NULL THEN 'wmo' WHEN c.line_no IS NOT NULL THEN 'code' ELSE 'none' END AS match_type,
       CAST(coalesce(w.line_no, c.line_no) AS BIGINT) AS line_no
FROM req r LEFT JOIN by_wmo w USING (request_id) LEFT JOIN by_code c USING (request_id)
