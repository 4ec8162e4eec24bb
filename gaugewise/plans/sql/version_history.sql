-- Ten newest versions per site with champion flag and hold-out scores.
WITH c AS (SELECT site_id, arg_max(version, ("at", event_id)) AS version FROM alias_events WHERE alias = 'champion' GROUP BY site_id),
v AS (SELECT DISTINCT * FROM model_versions),
t AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY version DESC)::INT AS rank FROM v)
SELECT t.site_id, t.rank, t.version, coalesce(t.version = c.version, false) AS champion,
       substr(t.run_id, 1, 8) AS run_id_short, r.metrics['test_pi'] AS pi, r.metrics['test_rmse'] AS rmse,
       t.promoted, t.reason
FROM t LEFT JOIN c USING (site_id) LEFT JOIN model_runs r ON r.run_id = t.run_id
WHERE t.rank <= 10
