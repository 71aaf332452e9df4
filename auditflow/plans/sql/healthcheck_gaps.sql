-- Successive health checks of a node more than 300 seconds apart, with the starts in between.
WITH checks AS (
  SELECT DISTINCT node, ts
  FROM request_log
  WHERE ts IS NOT NULL AND method = 'GET' AND path = '/healthcheck'
), pairs AS (
  SELECT node, lag(ts) OVER (PARTITION BY node ORDER BY ts) AS gap_start, ts AS gap_end
  FROM checks
)
SELECT node, gap_start, gap_end,
       (SELECT count(*) FROM process_starts s
        WHERE s.node = p.node AND s.started_at > p.gap_start AND s.started_at <= p.gap_end) AS restarts
FROM pairs p
WHERE gap_end - gap_start > INTERVAL 300 SECOND
