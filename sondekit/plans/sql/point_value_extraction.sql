-- The number in each successful response body: the first line with '=' and 'value' or 'band' (any case)
-- whose text after the last '=' (spaces, then quotes, stripped) is a decimal number.
SELECT request_key, fetched_at, status,
       CASE WHEN status = 200 THEN
           list_filter(
               list_transform(
                   list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                   lambda l: CASE WHEN contains(l, '=') AND (contains(lower(l), 'value') OR contains(lower(l), 'band'))
                              AND regexp_full_match(
                                  trim(regexp_replace(trim(string_split(l, '=')[-1]), '^[''"]+|[''"]+$', '', 'g')),
                                  '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(trim(regexp_replace(trim(string_split(l, '=')[-1]), '^[''"]+|[''"]+$', '', 'g'))
                                   AS DOUBLE) END),
               lambda v: v IS NOT NULL)[1]
       END AS value
FROM responses
