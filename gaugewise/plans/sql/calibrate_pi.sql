-- Rolling-PI alarm calibration per site at 30, 60 and 90 rows.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST, model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days) WHERE rn = 1),
p AS (SELECT site_id, date, 30 AS window_rows,
  CASE WHEN count(*) OVER f30 = 30 AND sum(CASE WHEN se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL AND isfinite(se_persistence) THEN 1 ELSE 0 END) OVER f30 = 30
        AND sum(se_persistence) OVER f30 > 0 THEN 1 - sum(se_model) OVER f30 / sum(se_persistence) OVER f30 END AS pi
  FROM m WINDOW f30 AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) UNION ALL SELECT site_id, date, 60 AS window_rows,
  CASE WHEN count(*) OVER f60 = 60 AND sum(CASE WHEN se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL AND isfinite(se_persistence) THEN 1 ELSE 0 END) OVER f60 = 60
        AND sum(se_persistence) OVER f60 > 0 THEN 1 - sum(se_model) OVER f60 / sum(se_persistence) OVER f60 END AS pi
  FROM m WINDOW f60 AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) UNION ALL SELECT site_id, date, 90 AS window_rows,
  CASE WHEN count(*) OVER f90 = 90 AND sum(CASE WHEN se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL AND isfinite(se_persistence) THEN 1 ELSE 0 END) OVER f90 = 90
        AND sum(se_persistence) OVER f90 > 0 THEN 1 - sum(se_model) OVER f90 / sum(se_persistence) OVER f90 END AS pi
  FROM m WINDOW f90 AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
v AS (SELECT *, lag(pi) OVER (PARTITION BY site_id, window_rows ORDER BY date) AS prev FROM p WHERE pi IS NOT NULL)
SELECT site_id, window_rows::INT AS window_rows, count(*) AS n_windows, quantile_cont(pi, 0.5) AS median, min(pi) AS min,
       quantile_cont(pi, 0.01) AS p01, quantile_cont(pi, 0.05) AS p05, avg(CASE WHEN pi < 0 THEN 1.0 ELSE 0.0 END) AS share_below_zero,
       count(*) FILTER (WHERE pi < 0 AND (prev IS NULL OR prev >= 0)) AS episodes,
       least(greatest(quantile_cont(pi, 0.01), -1.0), 0.0) AS suggested_threshold
FROM v GROUP BY site_id, window_rows
