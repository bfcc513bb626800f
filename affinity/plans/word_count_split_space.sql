WITH w AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word
