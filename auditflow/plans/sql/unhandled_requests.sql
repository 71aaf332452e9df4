-- Unhandled requests per exact (method, path).
WITH unhandled AS (
  SELECT DISTINCT request_id, method, path, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND NOT ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))
)
SELECT method, path,
       CASE WHEN path IN ('/healthcheck', '/register', '/login') THEN 'wrong_method'
            ELSE 'no_route' END AS reason,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
FROM unhandled
GROUP BY method, path
