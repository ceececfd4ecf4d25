-- Landed paths that arrived more than once, with their first and last landing and distinct contents.
WITH landings AS (
    SELECT 'obs' AS source, file_path, landed_at, content FROM obs_files
    UNION ALL
    SELECT 'fx' AS source, file_path, landed_at, content FROM fx_files
)
SELECT source, file_path, count(*) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT content) AS versions
FROM landings
GROUP BY source, file_path
HAVING count(*) > 1
