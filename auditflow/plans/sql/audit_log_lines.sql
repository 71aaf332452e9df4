-- The audit text lines of all failed logins, logger 'auth'.
WITH failures AS (
  SELECT DISTINCT request_id, ts, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
)
SELECT 'WARNING:auth:TS=' || replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || ' LVL=WARNING EP=/login IP=' || client_ip
         || ' MSG=Tentativa de login malsucedida' AS line
FROM failures
