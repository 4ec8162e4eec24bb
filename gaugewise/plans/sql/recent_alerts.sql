-- Each site's eight latest logged decisions.
SELECT site_id, rank::INT AS rank, logged_at, as_of, status, action, reason, pi, drift_share, is_anomaly
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY logged_at DESC, as_of DESC,
        status ASC NULLS LAST, action ASC NULLS LAST, reason ASC NULLS LAST) AS rank FROM alerts)
WHERE rank <= 8
