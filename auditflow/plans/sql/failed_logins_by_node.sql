-- Failures and distinct failing clients per UTC day and process host.
WITH failures AS (
  SELECT DISTINCT request_id, ts, client_ip, node
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
)
SELECT CAST(ts AS DATE) AS day, node,
       CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM failures
GROUP BY ALL
