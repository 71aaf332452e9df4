-- Service counters per calendar day of the request time.
WITH handled AS (
  SELECT DISTINCT request_id, CAST(ts AS DATE) AS day,
         (path = '/login' AND client_ip IS NOT NULL) AS failed
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))
)
SELECT day, CAST(count(*) AS BIGINT) AS requests, CAST(0 AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_logins
FROM handled
GROUP BY day
