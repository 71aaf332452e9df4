-- The ten clients with the most failures; ties by client string.
WITH failures AS (
  SELECT DISTINCT request_id, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
), per_client AS (
  SELECT client_ip, CAST(count(*) AS BIGINT) AS failures FROM failures GROUP BY client_ip
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, client_ip ASC) AS INTEGER) AS rank,
       client_ip, failures
FROM per_client
ORDER BY failures DESC, client_ip ASC
LIMIT 10
