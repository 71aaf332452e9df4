-- The raw request log, every row and column as stored.
SELECT request_id, ts, method, path, client_ip, node, received_at
FROM request_log
