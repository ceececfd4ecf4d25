-- Unbroken periods of inversion per site and model over the latest run of each valid time: a period ends with a
-- sounding without inversion or a gap of more than three hours.
WITH latest AS (
    SELECT * FROM {{boundary_layer_summary}}
    QUALIFY row_number() OVER (PARTITION BY site_id, model, valid_time ORDER BY init_time DESC, run_id DESC) = 1
), neighbours AS (
    SELECT *, lag(valid_time) OVER series AS before, lag(inv_base_m IS NOT NULL) OVER series AS before_capped,
           lead(valid_time) OVER series AS after
    FROM latest WINDOW series AS (PARTITION BY site_id, model ORDER BY valid_time)
), numbered AS (
    SELECT *, sum(CASE WHEN before_capped AND valid_time - before <= INTERVAL 3 HOUR THEN 0 ELSE 1 END)
                  OVER (PARTITION BY site_id, model ORDER BY valid_time) AS period
    FROM neighbours WHERE inv_base_m IS NOT NULL
)
SELECT site_id, model, min(valid_time) AS first_valid_time, max(valid_time) AS last_valid_time,
       max(CASE WHEN last THEN breakup END) AS breakup_time, count(*) AS soundings, max(inv_strength_c) AS max_strength_c,
       max(warming_c) AS max_warming_c, min(ventilation_index) AS min_ventilation_index
FROM (SELECT *, CASE WHEN after - valid_time <= INTERVAL 3 HOUR THEN after END AS breakup,
             valid_time = max(valid_time) OVER (PARTITION BY site_id, model, period) AS last
      FROM numbered)
GROUP BY site_id, model, period
