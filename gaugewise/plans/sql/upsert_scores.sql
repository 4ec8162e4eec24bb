-- Newest score per site and day; NaN above every number and NULL below all.
SELECT site_id, date, prediction, actual, persistence, model_run_id, error, se_model, se_persistence, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST,
        model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days)
WHERE rn = 1
