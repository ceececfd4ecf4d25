-- First station (smallest line_no) in the request's 0.1-degree cell, cells rounded half to even.
SELECT r.request_id, CAST(min(s.line_no) AS BIGINT) AS line_no
FROM sounding_requests r
LEFT JOIN stations s
  ON round_even(r.lat * 10, 0) = round_even(s.lat * 10, 0) AND round_even(r.lon * 10, 0) = round_even(s.lon * 10, 0)
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
GROUP BY r.request_id
