WITH f AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS fields
  FROM movie_lines),
good AS (
  SELECT TRY_CAST(fields[1] AS INTEGER) AS movie_id, fields[2:24] AS version FROM f
  WHERE len(fields) = 24 AND regexp_full_match(fields[1], '[+-]?[0-9]+')
    AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL)
SELECT movie_id, count(*) AS n_lines, count(DISTINCT version) AS n_versions,
       count(DISTINCT version) > 1 AS conflicting
FROM good GROUP BY movie_id HAVING count(*) > 1
