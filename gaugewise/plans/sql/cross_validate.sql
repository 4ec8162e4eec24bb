-- Mean of per-fold RMSEs per trial.
SELECT trial_id, search_run_id, method, trial_no, n_folds, cv_rmse FROM (SELECT trial_id, search_run_id, method, trial_no, coalesce(len(fold_rmse), 0)::INT AS n_folds, CASE WHEN fold_rmse IS NULL OR len(fold_rmse) = 0 OR len(list_filter(fold_rmse, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL ELSE list_sum(fold_rmse) / len(fold_rmse) END AS cv_rmse, params FROM trials)
