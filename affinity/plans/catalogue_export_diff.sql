WITH f AS (
  SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS fields FROM movie_lines),
good AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS movie_id,
         {'title': fields[2], 'release_date': fields[3], 'video_release_date': fields[4],
          'url': fields[5], 'genre_flags': fields[6:24]} AS v
  FROM f WHERE len(fields) = 24 AND regexp_full_match(fields[1], '[+-]?[0-9]+')
    AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL),
e AS (SELECT movie_id, count(*) AS n_lines, count(DISTINCT v) AS versions, any_value(v) AS v
      FROM good GROUP BY movie_id),
j AS (SELECT coalesce(e.movie_id, m.movie_id) AS movie_id, coalesce(n_lines, 0) AS n_lines,
             versions, m.movie_id IS NULL AS added,
             list_filter([
               CASE WHEN v.title IS DISTINCT FROM m.title THEN 'title' END,
               CASE WHEN v.release_date IS DISTINCT FROM m.release_date THEN 'release_date' END,
               CASE WHEN v.video_release_date IS DISTINCT FROM m.video_release_date THEN 'video_release_date' END,
               CASE WHEN v.url <> coalesce(m.url, '') THEN 'url' END,
               CASE WHEN v.genre_flags IS DISTINCT FROM m.genre_flags THEN 'genre_flags' END],
               lambda x: x IS NOT NULL) AS changed
      FROM e FULL JOIN movies m ON e.movie_id = m.movie_id),
s AS (SELECT *, CASE WHEN versions > 1 THEN 'conflict' WHEN added THEN 'added'
                     WHEN versions IS NULL THEN 'missing' WHEN len(changed) > 0 THEN 'changed' END AS status FROM j)
SELECT movie_id, status, n_lines, CASE WHEN status = 'changed' THEN changed ELSE [] END AS changed_fields
FROM s WHERE status IS NOT NULL
