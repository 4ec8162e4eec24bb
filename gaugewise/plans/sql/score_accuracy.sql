-- Accuracy per site over merged scores; usable rows have finite prediction and actual.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST, model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days) WHERE rn = 1),
u AS (SELECT *, prediction IS NOT NULL AND isfinite(prediction) AND actual IS NOT NULL AND isfinite(actual) AS ok,
             se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL AND isfinite(se_persistence) AS pair
      FROM m),
a AS (SELECT site_id, avg(CASE WHEN ok THEN actual END) AS mean_a FROM u GROUP BY site_id)
SELECT u.site_id,
  count(*) FILTER (WHERE ok) AS n_rows,
  sqrt(avg(CASE WHEN ok THEN (prediction - actual) ^ 2 END)) AS rmse,
  avg(CASE WHEN ok THEN abs(prediction - actual) END) AS mae,
  CASE WHEN sum(CASE WHEN ok THEN (actual - mean_a) ^ 2 END) <> 0
       THEN 1 - sum(CASE WHEN ok THEN (prediction - actual) ^ 2 END) / sum(CASE WHEN ok THEN (actual - mean_a) ^ 2 END) END AS nse,
  count(*) FILTER (WHERE pair) AS n_pairs,
  CASE WHEN sum(CASE WHEN pair THEN se_persistence END) <> 0
       THEN 1 - sum(CASE WHEN pair THEN se_model END) / sum(CASE WHEN pair THEN se_persistence END) END AS pi
FROM u JOIN a USING (site_id) GROUP BY u.site_id
