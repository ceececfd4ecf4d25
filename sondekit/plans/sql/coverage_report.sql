-- Sample requests, hits, misses and hit percentage per model and overall, with empty steps and failed runs.
WITH ranked AS (
    SELECT model, run_id, init_time, valid_time, variable, pressure_hpa,
           value IS NOT NULL AND NOT isnan(value) AND value > -1000 AS good,
           row_number() OVER (PARTITION BY run_id, valid_time, variable, pressure_hpa
                              ORDER BY fetched_at DESC, sample_id ASC) AS rn
    FROM model_samples
), samples AS (
    SELECT model, run_id, init_time, valid_time, good AS hit FROM ranked WHERE rn = 1
), runs AS (
    SELECT model, run_id, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
           count(DISTINCT valid_time) FILTER (
               WHERE epoch(valid_time) - epoch(init_time) BETWEEN 0 AND 172800
                 AND (epoch(valid_time) - epoch(init_time)) % 10800 = 0) AS steps_present
    FROM samples
    GROUP BY model, run_id
), grouped AS (
    SELECT model, sum(requests) AS requests, sum(hits) AS hits, sum(17 - steps_present) AS empty_steps,
           count(*) FILTER (WHERE hits = 0) AS failed_runs
    FROM runs GROUP BY ROLLUP (model)
)
SELECT model, CAST(requests AS BIGINT) AS requests, CAST(hits AS BIGINT) AS hits,
       CAST(requests - hits AS BIGINT) AS misses,
       CASE WHEN requests > 0 THEN 100.0 * hits / requests ELSE 0.0 END AS hit_pct,
       CAST(empty_steps AS BIGINT) AS empty_steps, CAST(failed_runs AS BIGINT) AS failed_runs
FROM grouped
