-- Sample box (half-width per model) around each point request, and the point's pixel on a 50 x 50 canvas.
WITH pts AS (
    SELECT request_id, upper(trim(model)) AS model, lat, lon,
           CASE upper(trim(model)) WHEN 'HRDPS' THEN 0.03 WHEN 'RDPS' THEN 0.12 WHEN 'GDPS' THEN 0.18 END AS half
    FROM sounding_requests
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND upper(trim(model)) IN ('HRDPS', 'RDPS', 'GDPS')
), box AS (
    SELECT request_id, model, lat, lon, lat - half AS south, lon - half AS west, lat + half AS north,
           lon + half AS east
    FROM pts
)
SELECT request_id, model, south, west, north, east,
       CAST(round_even((lon - west) / (east - west) * 50, 0) AS INTEGER) AS pix_x,
       CAST(round_even((lat - south) / (north - south) * 50, 0) AS INTEGER) AS pix_y
FROM box
