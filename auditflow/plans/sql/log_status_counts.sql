-- Access-log responses per node and HTTP status.
WITH lines AS (
  SELECT DISTINCT line_id, node, regexp_replace(line, '[ \t\r]+$', '') AS s FROM log_lines
), tails AS (
  SELECT node, s, split_part(s, '" ', -1) AS tail FROM lines
  WHERE starts_with(s, 'INFO:') AND contains(s, ' - "') AND contains(s, '" ')
)
SELECT node, CAST(substr(tail, 1, 3) AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS lines
FROM tails
WHERE regexp_matches(tail, '^[0-9]{3}( |$)')
GROUP BY ALL
