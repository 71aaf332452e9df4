-- Raw rows breaking each input rule.
WITH r AS (
  SELECT *, (ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL) AS valid FROM request_log
), nodes AS (SELECT DISTINCT node FROM process_starts)
SELECT 'rows' AS rule, CAST(count(*) AS BIGINT) AS row_count FROM r
UNION ALL SELECT 'repeated_rows', CAST(count(*) - count(DISTINCT request_id) AS BIGINT) FROM r
UNION ALL SELECT 'null_ts', CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'null_method', CAST(count(*) FILTER (WHERE method IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'null_path', CAST(count(*) FILTER (WHERE path IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'late_rows', CAST(count(*) FILTER (
  WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS BIGINT) FROM r
UNION ALL SELECT 'unhandled', CAST(count(*) FILTER (WHERE valid AND NOT ((method = 'GET' AND path = '/healthcheck') OR (method = 'POST' AND path IN ('/register', '/login')))) AS BIGINT) FROM r
UNION ALL SELECT 'login_without_client', CAST(count(*) FILTER (
  WHERE valid AND method = 'POST' AND path = '/login' AND client_ip IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'unknown_node', CAST(count(*) FILTER (
  WHERE node NOT IN (SELECT node FROM nodes WHERE node IS NOT NULL)) AS BIGINT) FROM r
