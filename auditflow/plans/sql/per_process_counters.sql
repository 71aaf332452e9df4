-- Counters per process lifetime, zeros included.
WITH lifetimes AS (
  SELECT start_id, node, started_at,
         lead(started_at) OVER (PARTITION BY node ORDER BY started_at, start_id) AS ended_at
  FROM process_starts
), handled AS (
  SELECT DISTINCT request_id, ts, node, (path = '/login' AND client_ip IS NOT NULL) AS failed
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))
), assigned AS (
  SELECT p.start_id, h.failed
  FROM handled h JOIN lifetimes p
    ON h.node = p.node AND h.ts >= p.started_at AND (p.ended_at IS NULL OR h.ts < p.ended_at)
)
SELECT p.start_id, p.node, p.started_at,
       CAST(count(a.start_id) AS BIGINT) AS requests, CAST(0 AS BIGINT) AS errors,
       CAST(count(a.start_id) FILTER (WHERE a.failed) AS BIGINT) AS failed_logins
FROM lifetimes p LEFT JOIN assigned a ON a.start_id = p.start_id
GROUP BY p.start_id, p.node, p.started_at
