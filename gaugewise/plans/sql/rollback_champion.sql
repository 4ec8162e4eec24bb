-- Highest gate-passed version below the current champion.
WITH c AS (SELECT site_id, arg_max(version, ("at", event_id)) AS version FROM alias_events
           WHERE alias = 'champion' GROUP BY site_id),
v AS (SELECT DISTINCT site_id, version, promoted FROM model_versions)
SELECT v.site_id, any_value(c.version)::INT AS current_version,
       max(CASE WHEN v.promoted AND (c.version IS NULL OR v.version < c.version) THEN v.version END)::INT AS rollback_to,
       max(CASE WHEN v.promoted AND (c.version IS NULL OR v.version < c.version) THEN v.version END) IS NOT NULL AS ok
FROM v LEFT JOIN c USING (site_id) GROUP BY v.site_id
