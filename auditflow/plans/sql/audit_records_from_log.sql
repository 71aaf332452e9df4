-- Audit records parsed from the service log, one per line_id.
WITH lines AS (
  SELECT DISTINCT line_id, node, regexp_replace(line, '[ \t\r]+$', '') AS s
  FROM log_lines
), parsed AS (
  SELECT line_id, node,
         regexp_extract(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$', 1) AS logger,
         TRY_CAST(replace(regexp_extract(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$', 2), 'T', ' ') AS TIMESTAMP) AS ts,
         regexp_extract(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$', 4) AS client_ip,
         regexp_matches(s, '(?s)^WARNING:([^:]+):TS=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?) LVL=WARNING EP=/login IP=(.*) MSG=Tentativa de login malsucedida$') AS ok
  FROM lines
)
SELECT line_id, node, logger, ts, client_ip FROM parsed WHERE ok AND ts IS NOT NULL
