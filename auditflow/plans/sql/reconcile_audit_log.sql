-- Keys (ts, client_ip) where failed logins and audit lines written differ.
WITH failures AS (
  SELECT DISTINCT request_id, ts, client_ip
  FROM request_log
  WHERE ts IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL
    AND method = 'POST' AND path = '/login' AND client_ip IS NOT NULL
), expected AS (
  SELECT ts, client_ip, count(*) AS n FROM failures GROUP BY ALL
), lines AS (
  SELECT DISTINCT line_id, regexp_replace(line, '[ \t\r]+$', '') AS s FROM service_log
), records AS (
  SELECT TRY_CAST(replace(regexp_extract(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$', 2), 'T', ' ') AS TIMESTAMP) AS ts,
         regexp_extract(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$', 4) AS client_ip
  FROM lines
  WHERE starts_with(s, 'WARNING:auth:')
    AND regexp_matches(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$')
), written AS (
  SELECT ts, client_ip, count(*) AS n FROM records WHERE ts IS NOT NULL GROUP BY ALL
), joined AS (
  SELECT coalesce(e.ts, w.ts) AS ts, coalesce(e.client_ip, w.client_ip) AS client_ip,
         CAST(coalesce(e.n, 0) AS BIGINT) AS expected, CAST(coalesce(w.n, 0) AS BIGINT) AS written
  FROM expected e FULL OUTER JOIN written w ON e.ts = w.ts AND e.client_ip = w.client_ip
)
SELECT ts, client_ip, expected, written,
       CAST(greatest(expected - written, 0) AS BIGINT) AS missing,
       CAST(greatest(written - expected, 0) AS BIGINT) AS extra,
       CASE WHEN expected > written THEN 'missing' ELSE 'extra' END AS status
FROM joined
WHERE expected <> written
