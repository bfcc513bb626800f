WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events),
c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
top AS (SELECT movie_id FROM c ORDER BY n DESC, movie_id LIMIT 1000),
um AS (SELECT user_id, movie_id, count(*) AS n FROM r
       WHERE movie_id IN (SELECT movie_id FROM top) GROUP BY user_id, movie_id)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight,
       count(*) AS n_users
FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
