WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events),
c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
top AS (SELECT movie_id FROM c ORDER BY n DESC, movie_id LIMIT 50),
um AS (SELECT user_id, movie_id, count(*) AS n FROM r
       WHERE movie_id IN (SELECT movie_id FROM top) GROUP BY user_id, movie_id),
w AS (SELECT a.movie_id AS x, b.movie_id AS y, CAST(sum(a.n * b.n) AS BIGINT) AS weight
      FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT x AS movie_id, arg_max(y, (weight, -y)) AS neighbor_id, max(weight) AS weight,
       CAST(count(*) AS INTEGER) AS n_partners
FROM w GROUP BY x
