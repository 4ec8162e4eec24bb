-- Health of the December 2026 scoring pass with a 10 s duration.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST, model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days) WHERE rn = 1),
c AS (SELECT site_id, arg_max(version, ("at", event_id)) AS version FROM alias_events WHERE alias = 'champion' GROUP BY site_id),
v AS (SELECT DISTINCT site_id, version, run_id FROM model_versions),
age AS (SELECT c.site_id, (epoch_us(TIMESTAMPTZ '2027-01-01 06:00:00+00') - epoch_us(r.started_at)) / 86400000000.0 AS a
        FROM c LEFT JOIN v USING (site_id, version) LEFT JOIN model_runs r ON r.run_id = v.run_id),
s AS (SELECT site_id, count(*) AS rows_scored,
             count(*) FILTER (WHERE prediction IS NULL OR NOT isfinite(prediction)) AS nonfinite_predictions
      FROM m WHERE date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' GROUP BY site_id)
SELECT s.site_id, s.rows_scored, 10.0 AS duration_s, round(s.rows_scored / 10.0, 1) AS rows_per_s,
       s.nonfinite_predictions, round(age.a, 2) AS model_age_days
FROM s LEFT JOIN age USING (site_id)
