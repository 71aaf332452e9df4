-- Runs of a client's failures at most 300 s apart, kept with 20 or more.
WITH failures AS (
  SELECT DISTINCT request_id, ts, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
), marked AS (
  SELECT client_ip, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 300 SECOND
              THEN 1 ELSE 0 END AS opens
  FROM failures
  WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)
), numbered AS (
  SELECT client_ip, ts,
         sum(opens) OVER (PARTITION BY client_ip ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM marked
)
SELECT client_ip, min(ts) AS burst_start, max(ts) AS burst_end,
       CAST(count(*) AS BIGINT) AS attempts
FROM numbered
GROUP BY client_ip, burst
HAVING count(*) >= 20
