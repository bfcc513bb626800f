WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events),
g AS (SELECT movie_id, CAST(coalesce(list_position(genre_flags, '1'), 0) - 1 AS INTEGER) AS genre FROM movies),
ug AS (SELECT user_id, genre, count(*) AS n FROM r JOIN g USING (movie_id) GROUP BY user_id, genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight,
       count(*) AS n_users
FROM ug a JOIN ug b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY 1, 2
