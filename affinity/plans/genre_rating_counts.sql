WITH r AS (SELECT DISTINCT event_id, movie_id FROM rating_events),
per_movie AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
m AS (SELECT m.movie_id, m.genre_flags, coalesce(p.n, 0) AS n,
             CAST(coalesce(list_position(m.genre_flags, '1'), 0) - 1 AS INTEGER) AS primary_genre
      FROM movies m LEFT JOIN per_movie p USING (movie_id)),
g AS (SELECT CAST(range AS INTEGER) AS genre FROM range(-1, 19))
SELECT g.genre,
       CAST(count(m.movie_id) AS BIGINT) AS n_movies,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS n_ratings,
       CAST(coalesce((SELECT sum(n) FROM m WHERE m.primary_genre = g.genre), 0) AS BIGINT)
         AS n_primary_ratings
FROM g LEFT JOIN m ON (g.genre >= 0 AND m.genre_flags[g.genre + 1] = '1')
                   OR (g.genre = -1 AND NOT list_contains(m.genre_flags, '1'))
GROUP BY g.genre
