-- Uploads missing required columns, naming every missing one in the required order.
WITH headed AS (
    SELECT file_path, landed_at,
           list_transform(string_split(regexp_replace(string_split_regex(content, '\r?\n')[1], '^' || chr(65279), ''),
                                       ','), lambda h: trim(h)) AS header
    FROM user_files
), missing AS (
    SELECT file_path, landed_at,
           list_filter(['pressure_hPa', 'temperature_C', 'dew point temperature_C', 'wind direction_degree',
                        'wind speed_kmh', 'geopotential height_dm'], lambda n: NOT list_contains(header, n))
               AS missing_columns
    FROM headed
)
SELECT file_path, landed_at, missing_columns,
       'missing required columns: ' || array_to_string(missing_columns, ', ') AS message
FROM missing
WHERE len(missing_columns) > 0
