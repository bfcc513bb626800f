WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS fields
  FROM movie_lines),
t AS (
  SELECT *, len(fields) = 24 AS count_ok,
         CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS id
  FROM f),
e AS (SELECT *, CASE WHEN NOT count_ok THEN 'field_count' WHEN id IS NULL THEN 'bad_id' END AS error FROM t)
SELECT file_name, line_no,
       CASE WHEN error IS NULL THEN id END AS movie_id,
       CASE WHEN error IS NULL THEN fields[2] END AS title,
       CASE WHEN error IS NULL THEN fields[3] END AS release_date,
       CASE WHEN error IS NULL THEN fields[4] END AS video_release_date,
       CASE WHEN error IS NULL THEN fields[5] END AS url,
       CASE WHEN error IS NULL THEN fields[6:24] END AS genre_flags,
       error
FROM e
