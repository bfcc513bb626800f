WITH r AS (SELECT DISTINCT event_id, movie_id FROM rating_events),
c AS (SELECT movie_id, count(*) AS n_ratings FROM r GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings
FROM c ORDER BY n_ratings DESC, movie_id LIMIT 50
