WITH r AS (SELECT DISTINCT event_id, movie_id FROM rating_events),
c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
top AS (SELECT movie_id, n FROM c ORDER BY n DESC, movie_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY m.movie_id) - 1 AS INTEGER) AS node_index,
       m.movie_id AS id, m.title AS name,
       CAST(coalesce(list_position(m.genre_flags, '1'), 0) - 1 AS INTEGER) AS "group",
       top.n AS n_ratings
FROM movies m JOIN top USING (movie_id)
