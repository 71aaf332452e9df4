-- Lines per node and log level.
WITH lines AS (SELECT DISTINCT line_id, node, line FROM log_lines)
SELECT node,
       CASE WHEN starts_with(line, 'DEBUG:') THEN 'DEBUG'
            WHEN starts_with(line, 'INFO:') THEN 'INFO'
            WHEN starts_with(line, 'WARNING:') THEN 'WARNING'
            WHEN starts_with(line, 'ERROR:') THEN 'ERROR'
            WHEN starts_with(line, 'CRITICAL:') THEN 'CRITICAL'
            ELSE 'OTHER' END AS level,
       CAST(count(*) AS BIGINT) AS lines
FROM lines
GROUP BY ALL
