-- Valid request rows, one per request_id.
SELECT DISTINCT request_id, ts, method, path, client_ip, node, received_at
FROM request_log
WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
