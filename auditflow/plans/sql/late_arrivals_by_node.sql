-- Requests that arrived over an hour late, per node and day of the request.
WITH once AS (
  SELECT DISTINCT request_id, node, CAST(ts AS DATE) AS day,
         received_at - ts > INTERVAL 1 HOUR AS late
  FROM request_log WHERE ts IS NOT NULL
)
SELECT node, day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_requests
FROM once GROUP BY node, day HAVING count(*) FILTER (WHERE late) > 0
