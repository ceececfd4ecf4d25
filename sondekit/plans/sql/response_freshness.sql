-- Per request key: fresh when its latest successful response (fetched at or before as_of) is at most one
-- hour older than as_of, else pending; as_of is the latest fetched_at in the table.
WITH valued AS (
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
), staged AS (
    SELECT v.*, (SELECT max(fetched_at) FROM responses) AS as_of FROM valued v
), latest AS (
    SELECT request_key, any_value(as_of) AS as_of,
           max(fetched_at) FILTER (WHERE status = 200 AND fetched_at <= as_of) AS latest_fetched_at,
           arg_max(struct_pack(v := value), fetched_at) FILTER (WHERE status = 200 AND fetched_at <= as_of) AS l
    FROM staged GROUP BY request_key
)
SELECT request_key, latest_fetched_at,
       CASE WHEN latest_fetched_at IS NOT NULL AND epoch_us(as_of) - epoch_us(latest_fetched_at) <= 3600000000
            THEN 'fresh' ELSE 'pending' END AS state,
       CASE WHEN latest_fetched_at IS NOT NULL AND epoch_us(as_of) - epoch_us(latest_fetched_at) <= 3600000000
            THEN l.v END AS value
FROM latest
