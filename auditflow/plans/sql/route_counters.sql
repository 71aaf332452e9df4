-- Requests and failed logins per route, all three routes.
WITH handled AS (
  SELECT DISTINCT request_id, method, path, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))
), routes(method, path) AS (
  VALUES ('GET', '/healthcheck'), ('POST', '/register'), ('POST', '/login')
)
SELECT r.method, r.path,
       CAST(count(h.request_id) AS BIGINT) AS requests,
       CAST(count(h.request_id) FILTER (WHERE h.path = '/login' AND h.client_ip IS NOT NULL) AS BIGINT)
         AS failed_logins
FROM routes r LEFT JOIN handled h ON h.method = r.method AND h.path = r.path
GROUP BY r.method, r.path
