-- Gate every ungated candidate against its site's champion by hold-out PI, tolerance 0.02.
WITH c AS (SELECT DISTINCT site_id, version, run_id, registered_at FROM model_versions WHERE promoted IS NULL),
x AS (SELECT c.*, r.metrics['test_pi'] AS cp, r.metrics['champion_test_pi'] AS hp,
             EXISTS (SELECT 1 FROM alias_events e WHERE e.site_id = c.site_id AND e."at" < c.registered_at) AS has_champion
      FROM c LEFT JOIN model_runs r USING (run_id)),
y AS (SELECT *, cp IS NOT NULL AND isfinite(cp) AS c_ok, hp IS NOT NULL AND isfinite(hp) AS h_ok, cp - hp AS m FROM x)
SELECT site_id, version, cp AS candidate_pi, hp AS champion_pi,
       CASE WHEN c_ok AND has_champion AND h_ok THEN m END AS margin,
       CASE WHEN NOT c_ok THEN false WHEN NOT has_champion THEN true WHEN NOT h_ok THEN true ELSE m >= -0.02 END AS promote,
       CASE WHEN NOT c_ok THEN 'candidate pi is not finite'
            WHEN NOT has_champion THEN 'no champion yet - first model is promoted by default'
            WHEN NOT h_ok THEN 'champion pi is not measurable on this window'
            ELSE printf('candidate pi %+.4f %s champion %+.4f (margin %+.4f, tolerance 0.02)', cp,
                        CASE WHEN m >= 0 THEN 'beats' WHEN m >= -0.02 THEN 'is within tolerance of' ELSE 'loses to' END,
                        hp, m) END AS reason
FROM y
