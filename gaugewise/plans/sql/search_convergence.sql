-- Best CV RMSE so far after each trial of a search.
WITH t AS (SELECT trial_id, search_run_id, method, trial_no, coalesce(len(fold_rmse), 0)::INT AS n_folds, CASE WHEN fold_rmse IS NULL OR len(fold_rmse) = 0 OR len(list_filter(fold_rmse, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL ELSE list_sum(fold_rmse) / len(fold_rmse) END AS cv_rmse, params FROM trials)
SELECT search_run_id, trial_no, cv_rmse,
       min(cv_rmse) OVER (PARTITION BY search_run_id ORDER BY trial_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM t
