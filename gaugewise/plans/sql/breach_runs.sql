-- Runs of consecutive non-null rolling PI values below zero, longest first.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST, model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days) WHERE rn = 1),
w AS (
  SELECT site_id, date,
    count(*) OVER f AS n,
    sum(CASE WHEN se_model IS NOT NULL AND isfinite(se_model) AND se_persistence IS NOT NULL
             AND isfinite(se_persistence) THEN 1 ELSE 0 END) OVER f AS good,
    sum(se_model) OVER f AS sm, sum(se_persistence) OVER f AS sp
  FROM m WINDOW f AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
p AS (SELECT site_id, date, CASE WHEN n = 90 AND good = 90 AND sp > 0 THEN 1 - sm / sp END AS pi FROM w),
q AS (SELECT site_id, date, pi < 0 AS below,
             row_number() OVER (PARTITION BY site_id ORDER BY date)
             - row_number() OVER (PARTITION BY site_id, pi < 0 ORDER BY date) AS island
      FROM p WHERE pi IS NOT NULL),
r AS (SELECT site_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days
      FROM q WHERE below GROUP BY site_id, island)
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n_days DESC, start_date)::INT AS rank FROM r
