-- Skill per site, year and month of merged scores.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST, model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days) WHERE rn = 1),
u AS (SELECT *, year(date) AS year, month(date) AS month,
             prediction IS NOT NULL AND isfinite(prediction) AND actual IS NOT NULL AND isfinite(actual) AS ok,
             se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL AND isfinite(se_persistence) AS pair
      FROM m),
a AS (SELECT site_id, year, month, avg(CASE WHEN ok THEN actual END) AS mean_a FROM u GROUP BY ALL)
SELECT u.site_id, u.year::INT AS year, u.month::INT AS month,
  count(*) FILTER (WHERE ok) AS n_days,
  sqrt(avg(CASE WHEN ok THEN (prediction - actual) ^ 2 END)) AS rmse,
  CASE WHEN sum(CASE WHEN ok THEN (actual - mean_a) ^ 2 END) <> 0
       THEN 1 - sum(CASE WHEN ok THEN (prediction - actual) ^ 2 END) / sum(CASE WHEN ok THEN (actual - mean_a) ^ 2 END) END AS nse,
  CASE WHEN sum(CASE WHEN pair THEN se_persistence END) <> 0
       THEN 1 - sum(CASE WHEN pair THEN se_model END) / sum(CASE WHEN pair THEN se_persistence END) END AS pi
FROM u JOIN a USING (site_id, year, month) GROUP BY u.site_id, u.year, u.month
