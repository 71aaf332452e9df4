-- Failed logins, one row per request_id.
SELECT DISTINCT request_id, ts, client_ip
FROM request_log
WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
  AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
