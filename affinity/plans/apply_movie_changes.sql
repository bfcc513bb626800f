WITH c AS (SELECT DISTINCT * FROM movie_changes),
last AS (SELECT movie_id, arg_max(c, (changed_at, change_id)) AS x FROM c GROUP BY movie_id),
merged AS (
  SELECT coalesce(m.movie_id, l.movie_id) AS movie_id, m, l.x
  FROM movies m FULL OUTER JOIN last l ON m.movie_id = l.movie_id)
SELECT movie_id,
       CASE WHEN x IS NULL THEN m.title ELSE x.title END AS title,
       CASE WHEN x IS NULL THEN m.release_date ELSE x.release_date END AS release_date,
       CASE WHEN x IS NULL THEN m.video_release_date ELSE x.video_release_date END AS video_release_date,
       CASE WHEN x IS NULL THEN m.url ELSE x.url END AS url,
       CASE WHEN x IS NULL THEN m.genre_flags ELSE x.genre_flags END AS genre_flags,
       CASE WHEN x IS NULL THEN m.added_at ELSE x.changed_at END AS updated_at
FROM merged WHERE x IS NULL OR x.op = 'upsert'
