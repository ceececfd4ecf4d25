-- Runs whose first sample landed more than 24 h after init time, with their fetch span and re-fetched rows.
WITH copies AS (
    SELECT run_id, valid_time, variable, pressure_hpa, count(*) AS n
    FROM model_samples
    GROUP BY run_id, valid_time, variable, pressure_hpa
), refetched AS (
    SELECT run_id, CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS refetched
    FROM copies GROUP BY run_id
), runs AS (
    SELECT run_id, any_value(site_id) AS site_id, any_value(model) AS model, any_value(init_time) AS init_time,
           min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM model_samples GROUP BY run_id
)
SELECT r.run_id, r.site_id, r.model, r.init_time, r.first_fetch, r.last_fetch,
       (epoch_us(r.first_fetch) - epoch_us(r.init_time)) / 3600000000.0 AS delay_h, f.refetched
FROM runs r JOIN refetched f USING (run_id)
WHERE (epoch_us(r.first_fetch) - epoch_us(r.init_time)) / 3600000000.0 > 24
