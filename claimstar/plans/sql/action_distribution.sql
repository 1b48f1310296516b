-- Rows per enforcement action, case ignored, most frequent first.
SELECT max(action) AS action, CAST(count(*) AS BIGINT) AS cnt
FROM enforcement_actions
GROUP BY lower(action)
ORDER BY cnt DESC, action ASC NULLS FIRST
