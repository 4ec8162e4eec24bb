-- One row per search run.
WITH t AS (SELECT trial_id, search_run_id, method, trial_no, coalesce(len(fold_rmse), 0)::INT AS n_folds, CASE WHEN fold_rmse IS NULL OR len(fold_rmse) = 0 OR len(list_filter(fold_rmse, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL ELSE list_sum(fold_rmse) / len(fold_rmse) END AS cv_rmse, params FROM trials),
p AS (SELECT search_run_id, min(cv_rmse) AS best, count(*) AS n FROM t GROUP BY search_run_id)
SELECT r.run_id AS search_run_id, r.parent_run_id AS campaign_run_id, r.site_id, r.method, p.best AS best_cv_rmse,
       r.metrics['test_rmse'] AS test_rmse, r.metrics['test_nse'] AS test_nse, r.metrics['test_pi'] AS test_pi,
       coalesce(p.n, 0) AS n_trials, r.metrics['time_sec'] AS time_sec,
       CASE WHEN coalesce(p.n, 0) > 0 THEN p.best / p.n END AS rmse_per_trial_efficiency
FROM model_runs r LEFT JOIN p ON p.search_run_id = r.run_id WHERE r.kind = 'search'
