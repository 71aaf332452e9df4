-- Login crashes on a missing client address, and all lines, per node.
WITH lines AS (
  SELECT DISTINCT line_id, node, regexp_replace(line, '[ \t\r]+$', '') AS s FROM log_lines
)
SELECT node,
       CAST(count(*) FILTER (WHERE s = 'AttributeError: ''NoneType'' object has no attribute ''host''')
            AS BIGINT) AS crashes,
       CAST(count(*) AS BIGINT) AS lines
FROM lines
GROUP BY node
