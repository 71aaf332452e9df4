-- One row per traceback header: its frames and the error line that ends it.
WITH lines AS (
  SELECT DISTINCT line_id, node, shipped_at, regexp_replace(line, '[ \t\r]+$', '') AS text
  FROM service_log
), marked AS (
  SELECT *, text = '' OR regexp_matches(text, '^[ \t]') AS body,
         text = 'Traceback (most recent call last):' AS header
  FROM lines
), anchored AS (
  SELECT *,
         max(CASE WHEN NOT body THEN line_id END) OVER w AS anchor_id
  FROM marked
  WINDOW w AS (PARTITION BY node ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), owned AS (
  SELECT a.*, h.line_id AS header_id
  FROM anchored a JOIN marked h ON h.node = a.node AND h.line_id = a.anchor_id AND h.header
), frames AS (
  SELECT header_id, count(*) AS frames,
         arg_min(ltrim(text, ' '), line_id) AS first_frame, arg_max(ltrim(text, ' '), line_id) AS last_frame
  FROM owned WHERE body AND starts_with(text, '  File "') GROUP BY header_id
), errors AS (
  SELECT header_id, text AS error_line, shipped_at AS error_ts, split_part(text, ':', 1) AS error_type
  FROM owned
  WHERE NOT body AND regexp_matches(text, '^[^ \t:]*($|:$|: )')
    AND split_part(text, ':', 1) NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
)
SELECT h.node, h.line_id, h.shipped_at AS ts, CAST(coalesce(f.frames, 0) AS BIGINT) AS frames,
       f.first_frame, f.last_frame, e.error_line, e.error_type, e.error_ts
FROM marked h
LEFT JOIN frames f ON f.header_id = h.line_id
LEFT JOIN errors e ON e.header_id = h.line_id
WHERE h.header
