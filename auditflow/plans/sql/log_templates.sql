-- Log lines per template: words that 0.1% of all lines share at a position stay.
WITH once AS (
  SELECT DISTINCT line_id, shipped_at, line FROM log_lines
), split AS (
  SELECT line_id, shipped_at,
         list_filter(string_split_regex(line, '[ \t\r]+'), lambda word: word <> '') AS words
  FROM once
), placed AS (
  SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
  FROM split
), fixed AS (
  SELECT position, word
  FROM placed
  GROUP BY position, word
  HAVING count(*) >= 0.001 * (SELECT count(*) FROM once)
), templates AS (
  SELECT line_id,
         string_agg(CASE WHEN fixed.word IS NULL THEN '<*>' ELSE placed.word END, ' '
                    ORDER BY placed.position) AS template
  FROM placed LEFT JOIN fixed ON placed.position = fixed.position AND placed.word = fixed.word
  GROUP BY line_id
)
SELECT coalesce(template, '') AS template, CAST(count(*) AS BIGINT) AS lines,
       min(shipped_at) AS first_shipped_at, max(shipped_at) AS last_shipped_at
FROM once LEFT JOIN templates USING (line_id)
GROUP BY 1
