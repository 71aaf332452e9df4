-- Failures with first and last attempt per exact client string.
WITH failures AS (
  SELECT DISTINCT request_id, ts, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
)
SELECT client_ip, CAST(count(*) AS BIGINT) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM failures
GROUP BY client_ip
