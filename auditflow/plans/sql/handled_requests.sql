-- Handled requests, one row per request_id.
SELECT DISTINCT request_id, ts, method, path, client_ip
FROM request_log
WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
  AND ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))
